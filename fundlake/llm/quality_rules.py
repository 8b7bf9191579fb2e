"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit
per failed rule, so that a policy, which names the rules that reject, is applied with a
bitwise test, and the effect of leaving a rule out is computed from the stored bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Name of each rule and when a document fails it, over the ledger's measurements. A rule's
# bit is its place in this list; new rules are added at the end.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 12 * n_words"),
    ("duplicate_lines", "100 * n_dup_lines > 60 * n_lines"),
)

# The rules that reject a document, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(name for name, _ in RULES),
}


def rule_mask(*names: str) -> int:
    """The bits of some rules."""
    places = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Words that lie in a window of three words found at two or more places.

    The hashed windows are sorted with their places, so that equal ones are neighbours.
    The places of those, in order, cover up to three words each.
    """

    def windows(h: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(h) - 3)
        return F.sort_array(F.transform(places, lambda i: F.struct(F.xxhash64(h[i], h[i + 1], h[i + 2]).alias("h"), i.alias("at"))))

    def equal_neighbours(s: Column) -> Column:
        near = lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(s, near), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), lambda s: _let(equal_neighbours(s), covered)))
    return F.when(F.size(words) >= 4, found).otherwise(F.lit(0).cast("long"))


def ledger(docs: DataFrame) -> DataFrame:
    """Measures each row of ``docs(doc_id, text)`` and stores which rules it fails.

    Returns ``doc_id``, the measurements ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a word, and those
    equal to an earlier one), ``n_repeat_words``, and ``failed``, a bitmask in the order
    of ``RULES``. Null and empty texts measure 0 throughout. Repeated rows are kept and
    other columns ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", "text", F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated(F.col("words")).alias("n_repeat_words"),
        )
    )
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, failed) in enumerate(RULES)]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def rejects(policy: str) -> Column:
    """Whether a row of the ledger fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(*POLICIES[policy]))) != 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does, from the ledger alone.

    Returns per rule: ``failed``, the documents that fail it, and ``only``, those that it
    alone rejects and that would stay without it. An empty ledger gives zeros.
    """
    names = POLICIES[policy]
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(rule_mask(*names))).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    effect = lambda name: F.struct(
        F.lit(name).alias("rule"),
        count(F.col("failed").bitwiseAND(F.lit(rule_mask(name))) != 0).alias("failed"),
        count(F.col("failed") == rule_mask(name)).alias("only"),
    )
    return masks.agg(F.array(*map(effect, names)).alias("effects")).select(F.inline("effects"))
