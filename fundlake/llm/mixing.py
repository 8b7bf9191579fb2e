"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks of equal length. Its
target settles how many slots of the mix it gets; a shuffle deals the slots of all sources
to the output shards. A source's slots are mapped through a pseudorandom permutation of its
blocks, one for each pass over the source, and joined with the documents by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from fundlake.llm.staging import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 16
MOST_PASSES = 2


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Words wanted of each source: ``source_no``, ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, weigh ``weights``, repeating. ``share`` of
    all words is divided by weight. No target exceeds ``MOST_PASSES`` times its source's
    size; the excess goes to the others by weight. There is one row per source, so the
    ordering windows here are small.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = totals.withColumn("source_no", F.row_number().over(order) - 1)
    weighed = numbered.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights)))
    most = MOST_PASSES * F.col("source_size")
    # Sources reach their limit in the order of limit by weight. What one more word of
    # weight gives the rest, once those before have reached theirs, decides where that ends.
    before = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = weighed.withColumn("level", level)
    # The first source below its limit sets the level for all after it.
    final = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct(most / F.col("weight"), "source", "level"))).over(everything)["level"]
    return levels.withColumn("final", final).select(
        "source_no", "source", "source_size", F.least(most.cast("double"), F.coalesce(F.col("final") * F.col("weight"), most.cast("double"))).alias("target")
    )


def _laid_out(sizes: DataFrame, group: int) -> DataFrame:
    """Adds ``start``, the words of the same source before each document.

    Running sums are taken within groups of about ``group`` documents and then over the
    groups, so that no source is ordered in one task.
    """
    dealt = sizes.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / group)))
    ahead = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("source_no", "part").agg(F.sum("size").alias("words")).withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    own = Window.partitionBy("source_no", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0)))
    return placed.join(parts.drop("words"), ["source_no", "part"]).withColumn("start", F.col("ahead") + F.col("within")).drop("part", "ahead", "within")


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """The image of ``place`` under a pseudorandom permutation of 0 to ``size`` - 1.

    A swap-or-not shuffle: in each round a place and its mirror image around a keyed point
    change places or not, as a hash of the larger one says.
    """

    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), r, *key).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), place, swap)


def draw_blocks(targets: DataFrame, block: int = 64, shard: int = 4096, seed: int = 0) -> DataFrame:
    """The blocks of the mix: ``shard``, ``source_no``, ``pass_no`` and ``block_no``.

    A source gets as many slots as its target takes of its blocks, one at least, however
    full its last block is. All slots are shuffled and cut into shards of ``shard`` slots,
    so a shard's counts are those of a multinomial draw by the targets, given the totals.
    Each pass over a source uses every block once, in an order of its own.

    The result grows with the words of the corpus, but Spark estimates it by the few rows of
    ``targets``. Joins with it name their method, or it would be broadcast.
    """
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order, whole = Window.orderBy("source_no"), Window.partitionBy()
    blocks = F.ceil(F.col("source_size") / block)
    wanted = F.greatest(F.round(blocks * F.col("target") / F.col("source_size")), F.lit(1)).cast("long")
    sources = targets.where("target > 0").select("source_no", blocks.alias("blocks"), wanted.alias("n"))
    placed = sources.select("*", (F.sum("n").over(order) - F.col("n")).alias("first"), F.sum("n").over(whole).alias("slots"))
    runs = placed.select("*", F.explode(F.expr(f"sequence(0L, (n - 1) div {shard})")).alias("run")).repartition(tasks, "source_no", "run")
    places = runs.select("*", F.explode(F.expr(f"sequence(run * {shard}, least((run + 1) * {shard}, n) - 1)")).alias("place"))
    passes = places.withColumn("pass_no", F.floor(F.col("place") / F.col("blocks")))
    shard_no = F.floor(permuted(F.col("first") + F.col("place"), F.col("slots"), F.lit(seed)) / shard)
    block_no = permuted(F.col("place") % F.col("blocks"), F.col("blocks"), F.col("source_no"), F.col("pass_no"), F.lit(seed))
    return passes.select(shard_no.alias("shard"), "source_no", "pass_no", block_no.alias("block_no"))


def _pieces(placed: DataFrame, block: int) -> DataFrame:
    """The part of each document in each block: ``skip`` words into the document, ``words`` long."""
    blocks = F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})"))
    cut = placed.where("size > 0").withColumn("block_no", blocks)
    begin = F.greatest(F.col("start"), F.col("block_no") * block)
    end = F.least(F.col("start") + F.col("size"), (F.col("block_no") + 1) * block)
    return cut.withColumn("skip", begin - F.col("start")).withColumn("words", end - begin)


def _with_targets(docs: DataFrame, work: WorkTables, weights: tuple[int, ...], share: float) -> tuple[DataFrame, DataFrame]:
    sizes = work.write("sizes", docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count("text").alias("size")))
    counts = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents")).withColumnRenamed("source", "s")
    targets = source_targets(sizes, weights, share)
    targets = work.write("targets", targets.join(counts, F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    own = targets.withColumnRenamed("source", "s")
    return sizes.join(own, F.col("source").eqNullSafe(F.col("s"))).drop("s", "source"), targets


def taken_words(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, block: int = 64, seed: int = 0, group: int = 50_000) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per row of ``docs(doc_id, text, source)``: ``doc_id``, ``size`` in
    words, and of its source ``source_size`` and ``target``; ``taken`` counts the words
    that the mix takes, each as often as it is taken, twice at most. A null source is a
    source of its own. Null and empty texts have size 0. Other columns are ignored. The
    same input and ``seed`` give the same mix.
    """
    work = WorkTables(docs.sparkSession, "mixing")
    sizes, targets = _with_targets(docs, work, weights, share)
    times = draw_blocks(targets, block, seed=seed).groupBy("source_no", "block_no").agg(F.count(F.lit(1)).alias("times"))
    key = ["doc_id", "size", "source_size", "target"]
    pieces = _pieces(_laid_out(sizes, group), block).select(*key, "source_no", "start", "block_no", "words")
    taken = (
        pieces.join(times.hint("merge"), ["source_no", "block_no"], "left")
        .groupBy(*key, "source_no", "start")
        .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken"))
        .select(*key, "taken")
    )
    return taken.union(sizes.where("size = 0").select(*key, F.lit(0).cast("long")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, block: int = 256, seed: int = 0, group: int = 50_000) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    Each pass over a source gives one row for each document that it takes words of, with
    just those words and the white space after them as ``text``; a document taken whole
    keeps its text as it is. An ``n_chars`` column is set to the new length. Rows that
    repeat a ``doc_id`` count as one, and documents without words are left out.
    """
    work = WorkTables(docs.sparkSession, "mixed-documents")
    once = work.write("documents", docs.dropDuplicates(["doc_id"]))
    sizes, targets = _with_targets(once, work, weights, share)
    pieces = _pieces(_laid_out(sizes, group), block).select("doc_id", "size", "source_no", "block_no", "skip", "words")
    parts = (
        pieces.join(draw_blocks(targets, block, seed=seed).hint("merge"), ["source_no", "block_no"])
        .groupBy("doc_id", "size", "pass_no")
        .agg(F.sort_array(F.collect_list(F.struct("skip", "words"))).alias("parts"), F.sum("words").alias("taken"))
        .select(F.col("doc_id").alias("_doc"), F.struct((F.col("taken") == F.col("size")).alias("whole"), "parts").alias("_mix"))
    )
    joined = once.join(parts, F.col("doc_id").eqNullSafe(F.col("_doc")))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform("_mix.parts", lambda p: F.slice(w, (p["skip"] + 1).cast("int"), p["words"].cast("int")))), ""))[0]
    mixed = joined.withColumn("text", F.when(F.col("_mix.whole"), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns])
