"""Quality ledger, source mix, URL filters and vector search against plain computations."""

import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F

from fundlake.llm import mixing, quality_rules
from fundlake.llm.url_filters import filter_captures
from fundlake.llm.vector_search import nearest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measurements_and_ablations(spark):
    texts = [None, "", "a b c a b c", "a a a a", "x\nx\n \n y #1 <b>", "é " * 70, " ".join(f"w{i}" for i in range(80))]
    rows = {r.doc_id: r for r in quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == expected
    assert rows[6].failed == 0 and rows[5].failed & quality_rules.rule_mask("repeated_words")
    ledger = spark.createDataFrame([(1,), (1,), (3,), (0,)], "failed long")
    assert [tuple(r) for r in quality_rules.ablations(ledger, "base").collect()] == [("few_words", 3, 2), ("repeated_words", 1, 0)]


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 37):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(n))


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 90), ["a", "b", "c", None][i % 4] if i % 7 else "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.taken_words(docs, block=8, group=50).collect()
    assert sorted(r.doc_id for r in taken) == list(range(400)) and all(r.taken <= 2 * r.size for r in taken)
    total = sum(r.size for r in taken)
    targets = {(r.source_size, r.target) for r in taken}
    assert abs(sum(t for _, t in targets) - 1.5 * total) < 1 and all(t <= 2 * s for s, t in targets)
    for size, target in targets:
        assert abs(sum(r.taken for r in taken if r.source_size == size) - target) < 0.05 * target
    mixed = mixing.mixed_documents(docs, block=8, group=50)
    assert mixed.columns == docs.columns and abs(mixed.select(F.sum(mixing.word_count("text"))).first()[0] - 1.5 * total) < 0.05 * total
    assert mixing.taken_words(docs.limit(0)).count() == 0


def test_sources_below_one_block_meet_their_targets(spark):
    sizes = {"tiny": [40], "small": [60, 40], "large": [500] * 60}
    rows = [(f"{source}{i}", "w " * n, source) for source, lengths in sizes.items() for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    taken = mixing.taken_words(docs).withColumn("source", F.regexp_extract("doc_id", "[a-z]+", 0))
    mixed = mixing.mixed_documents(docs).withColumn("taken", mixing.word_count("text"))
    for mix in (taken, mixed):
        words = {r.source: r.n for r in mix.groupBy("source").agg(F.sum("taken").alias("n")).collect()}
        assert (words["tiny"], words["small"]) == (80, 200) and abs(words["large"] - 1.5 * 30_140 + 280) <= 256


def test_drawn_blocks_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, "w " * 100, "a") for i in range(20)], "doc_id long, text string, source string")
    for mix in (mixing.taken_words(docs), mixing.mixed_documents(docs)):
        joins = [line for line in mix._jdf.queryExecution().executedPlan().toString().split("\n") if "Join [" in line and "block_no" in line]
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_shards_draw_their_sources(spark):
    targets = spark.createDataFrame([(0, 64_000, 64_000.0), (1, 128_000, 64_000.0)], "source_no int, source_size long, target double")
    drawn = mixing.draw_blocks(targets, shard=100).groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("source_no") == 0).alias("first")).collect()
    assert sorted(r.shard for r in drawn) == list(range(20)) and {r.n for r in drawn} == {100} and sum(r["first"] for r in drawn) == 1000
    assert 2 < np.std([r["first"] for r in drawn]) < 10


def test_lists_count_as_of_the_fetch(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = spark.createDataFrame(
        [("bad", "Example.com", True, day(5)), ("bad", "example.com", False, day(9)), ("ads", "a.org/x", True, day(1)), ("ads", None, True, day(1))],
        "list string, pattern string, listed boolean, day date",
    )
    seen = [("http://www.example.com/p", 4, []), ("http://www.example.com/p", 5, ["bad"]), ("https://u:p@EXAMPLE.com:8/", 8, ["bad"]), ("http://example.com", 9, []), ("http://a.org/x/y?q", 3, ["ads"]), ("http://a.org/xy", 3, []), ("http://notexample.com", 6, []), (None, 6, []), ("/x", 6, [])]
    captures = spark.createDataFrame([(i, url, dt.datetime(2024, 1, d, 12)) for i, (url, d, _) in enumerate(seen)], "page_id long, url string, fetched_at timestamp_ntz")
    found = {r.page_id: (r.lists, r.blocked) for r in filter_captures(captures, entries).collect()}
    assert found == {i: (lists, bool(lists)) for i, (_, _, lists) in enumerate(seen)}
    assert filter_captures(captures, entries.limit(0)).where("blocked").count() == 0


def test_neighbours_equal_brute_force(spark):
    x = np.random.default_rng(4).standard_normal((300, 16)).astype(np.float32)
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), rows_per_block=64, queries_per_block=4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    units = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 300, 20):
        score = np.round(units @ units[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(300), -score))[:5].tolist()) & set(found[q]))
    assert set(found) == set(range(0, 300, 20)) and hits >= 0.95 * 75
    assert found[100] == [101, 102, 103, 104, 105]
