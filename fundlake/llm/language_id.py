"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. The weights are learnt with
follow-the-regularised-leader under an elastic-net penalty, which leaves most of them at
zero, and the probabilities are calibrated with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from fundlake.llm.samples import different_texts
from fundlake.llm.words import slices

UNDETERMINED = "und"
ORDERS = (1, 2, 3)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the weight of each n-gram bucket for each of them; the last row is the bias.

    ``rarity`` is the inverse document frequency of each bucket. Features are shares of a
    text's total rarity, so a text of n-grams that are rare everywhere says little.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probabilities, one row per text."""
        grams, owners, _ = ngrams(texts, len(self.rarity))
        scores, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for order_grams, order_owners in zip(grams, owners):
            total += np.bincount(order_owners, self.rarity[order_grams], len(texts))
            for k in range(len(self.languages)):
                scores[:, k] += np.bincount(order_owners, self.weights[order_grams, k], len(texts))
        return _softmax((scores / np.maximum(total, 1)[:, None] + self.weights[-1]) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def ngrams(texts: pa.Array, buckets: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per order, the bucket and the text of each lower-case character n-gram; n-grams per text."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(lower).to_numpy(zero_copy_only=False)
    chars = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), lengths)
    grams, owners, rolled = [], [], np.zeros(len(chars) + 1, np.uint32)
    for order in ORDERS:
        last = chars[order - 1 :]
        rolled = (rolled[: len(last)] + last + np.uint32(order)) * np.uint32(0x9E3779B1)
        rolled ^= rolled >> np.uint32(15)
        inside = owner[: len(last)] == owner[order - 1 :]
        grams.append((rolled[inside] * np.uint32(0x85EBCA6B) >> np.uint32(8)) % np.uint32(buckets))
        owners.append(owner[: len(last)][inside])
    return grams, owners, sum(np.bincount(o, minlength=len(texts)) for o in owners)


def _frequencies(buckets: int):
    """Number of texts that each n-gram bucket occurs in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(buckets, np.int64), 0
        for batch in slices(batches, "text", 1 << 18):
            for start in range(0, len(batch), 1024):
                part = batch.column("text").slice(start, 1024)
                seen = np.zeros((len(part), buckets), bool)
                for grams, owners in zip(*ngrams(part, buckets)[:2]):
                    seen[owners, grams] = True
                total += seen.sum(axis=0)
                texts += len(part)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(found, buckets)), pa.array(np.append(total[found], texts))], names=["bucket", "texts"])

    return run


def _vectors(buckets: int):
    """Relative frequencies of the n-gram buckets of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, owners, counts = ngrams(batch.column("text"), buckets)
            keys, times = np.unique(np.concatenate(owners) * buckets + np.concatenate(grams), return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(batch) + 1) * buckets).astype(np.int32)
            share = (times / counts[keys // buckets]).astype(np.float32)
            parts = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((keys % buckets).astype(np.int32), share)]
            yield pa.record_batch([batch.column("lang"), *parts], names=["lang", "buckets", "shares"])

    return run


def _fit(vectors: list[tuple[np.ndarray, np.ndarray, int]], size: int, classes: int, l1: float, l2: float, epochs: int) -> np.ndarray:
    """FTRL-proximal over (features, values, class) rows; the last feature is the bias."""
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((0.1 + np.sqrt(n[at])) / 1.0 + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            at, x, label = vectors[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) * w
            n[at] += g * g
    return weights(np.arange(size))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back rows are likeliest.

    As in Platt scaling, ``n`` rows of a language count as right in ``n + 1`` of ``n + 2``
    cases. Rows that are all told apart would otherwise call for a temperature of 0.
    """
    rows = np.bincount(labels, minlength=scores.shape[1])
    doubt = 1 / (rows[labels] + 2)

    def loss(temperature: float) -> float:
        logs = np.log(np.maximum(_softmax(scores / temperature), 1e-300))
        right = logs[np.arange(len(labels)), labels]
        others = (logs.sum(axis=1) - right) / max(scores.shape[1] - 1, 1)
        return -((1 - doubt) * right + doubt * others).mean()

    return float(min(np.geomspace(0.01, 1000, 200), key=loss))


def train(labelled: DataFrame, rows_per_language: int = 500, buckets: int = 1 << 14, l1: float = 1e-4, l2: float = 1e-3, epochs: int = 4) -> LanguageModel:
    """Learns from ``labelled(text, lang)``; rows without text or lang are passed over.

    Document frequencies cover all rows. The weights are fitted where the job starts, on
    a pseudorandom choice of about ``rows_per_language`` different texts of each language. Without
    a row to learn from, the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    chosen, counts = different_texts(labelled, "lang", rows_per_language)
    if not counts:
        return LanguageModel((), np.zeros((buckets + 1, 0)), np.ones(buckets), 1.0)
    languages = tuple(sorted(counts))
    found = np.zeros(buckets + 1)
    frequencies = labelled.select("text").mapInArrow(_frequencies(buckets), "bucket long, texts long")
    for r in frequencies.groupBy("bucket").agg(F.sum("texts").alias("texts")).collect():
        found[r.bucket] = r.texts
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1

    rows = chosen.mapInArrow(_vectors(buckets), "lang string, buckets array<int>, shares array<float>").toPandas()

    def features(at: list[int], shares: list[float]) -> tuple[np.ndarray, np.ndarray]:
        value = np.asarray(shares, np.float64) * idf[np.asarray(at, np.int64)]
        return np.append(np.asarray(at, np.int64), buckets), np.append(100 * value / max(value.sum(), 1e-9), 1.0)

    vectors = [
        (*features(at, x), languages.index(lang))
        for lang, at, x in sorted(rows.itertuples(index=False), key=lambda r: (r[0], len(r[1]), list(r[1][:50]), list(r[2][:50])))
    ]
    held = vectors[::5] if len(vectors) >= 25 else vectors
    weights = _fit([v for i, v in enumerate(vectors) if i % 5 or len(vectors) < 25], buckets + 1, len(languages), l1, l2, epochs)
    temperature = _temperature(np.array([x @ weights[at] for at, x, _ in held]), np.array([label for *_, label in held]))
    weights[:-1] *= 100 * idf[:, None]
    return LanguageModel(languages, weights, idf, temperature)


def _predicted(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            p = model.probabilities(batch.column("text")) if model.languages else np.zeros((len(batch), 1))
            best = p.argmax(axis=1)
            letters = [bool(model.languages) and any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()]
            names = [model.languages[k] if known else UNDETERMINED for k, known in zip(best, letters)]
            scores = np.where(letters, p[np.arange(len(best)), best], 0.0)
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores))

    return run


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and its probability ``score`` to each row of ``docs``, by its whole ``text``.

    A text that is null or has no letter is ``und`` with score 0. Other columns are kept;
    earlier ones of these two names are replaced.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]).withColumn("text", F.col("text").cast("string"))
    schema = kept.select("*", F.lit("").cast("string").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for column in schema:
        column.nullable = True
    return kept.mapInArrow(_predicted(model), schema)


def known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.4) -> DataFrame:
    """``docs`` without the texts whose language cannot be told with ``least_score``.

    Null texts, texts without a letter, and most texts in languages that the model never
    saw are left out. Repeated rows are judged alike, and all columns are kept.
    """
    told = predict(docs, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score))
    return told.select(*[F.col(f"`{c}`") for c in docs.columns])
