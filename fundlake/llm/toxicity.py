"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are alike as far as they share subsequences of letters, where every gap costs
a factor. An insult with letters inserted, left out or appended stays close to the plain
one. A labelled text is a bag of words of which one may make it toxic; the machine is
trained on the word of each text that it finds most toxic, over Nyström features: kernel
values to a few landmark words, whitened.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundlake.llm.samples import different_documents, different_texts
from fundlake.llm.words import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LENGTH = 3
DECAY = 0.5
PIECE = 32
SPACED = re.compile(r"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D]{1,2}[\x20\x09-\x0D]+)+[^\x20\x09-\x0D]{1,2}(?![^\x20\x09-\x0D])")
SPAN = 12
MARKS = str.maketrans("", "", string.punctuation)
PADDING = 0xFFFFFFFF
ALIKE = 0.5
RATIO = 10


def words_in(text: str | None) -> list[str]:
    """Lower-case words without the punctuation at or in them; very long ones in overlapping pieces.

    Successive words of one or two letters also count joined together, in overlapping
    pieces of ``SPAN`` letters, since an insult may be written with spaces in it.
    """
    plain = text.lower().translate(MARKS) if text else ""
    words = WORD.findall(plain)
    if any(len(w) > PIECE for w in words):
        words = [w[i : i + PIECE] for w in words for i in range(0, max(1, len(w) - PIECE // 2), PIECE // 2)]
    for run in SPACED.findall(plain):
        joined = "".join(run.split())
        words += [joined[i : i + SPAN] for i in range(0, max(1, len(joined) - SPAN * 2 // 3), SPAN // 3)]
    return words


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words, padded with zeros."""
    size = max(map(len, words), default=0) or 1
    return np.frombuffer("".join(w.ljust(size, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(-1, size)


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Kernel of each row of ``left`` (n, letters) with each of ``right`` (n or 1, m, letters).

    Adds up all shared subsequences of ``LENGTH`` letters, each weighted by ``DECAY`` to
    the power of the letters that it spans in both words.
    """
    right = np.ascontiguousarray(np.moveaxis(right, 2, 0))
    shape = (len(right), len(left), right.shape[2])
    total = np.zeros(shape[1:], np.float32)
    partial = [np.ones(shape, np.float32), *(np.zeros(shape, np.float32) for _ in range(LENGTH - 1))]
    for letter in left.T:
        same = (right == np.where(letter, letter, PADDING)[None, :, None]) * np.float32(DECAY**2)
        total += (same * partial[-1]).sum(axis=0)
        for q in range(LENGTH - 1, 0, -1):
            step = same[:-1] * partial[q - 1][:-1]
            for j in range(1, len(step)):
                step[j] += DECAY * step[j - 1]
            partial[q] *= DECAY
            partial[q][1:] += step
    return total


def similarities(words: list[str], landmarks: list[str], block: int = 1024) -> np.ndarray:
    """Normalised kernel values, 1 for equal words; 0 for words with fewer than three letters."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    marks = _letters(landmarks)
    scale = np.sqrt(np.maximum(subsequence_kernel(marks, marks[:, None])[:, 0], 1e-9))
    block = max(1, block * 32 // max(len(landmarks), 32))
    by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
    for at in range(0, len(by_length), block):
        rows = by_length[at : at + block]
        letters = _letters([words[i] for i in rows])
        own = subsequence_kernel(letters, letters[:, None])[:, 0]
        out[rows] = subsequence_kernel(letters, marks[None]) / (np.sqrt(np.maximum(own, 1e-9))[:, None] * scale)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words and the machine's weight for each; ``slope`` and ``offset`` calibrate it."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def decisions(self, words: list[str]) -> np.ndarray:
        return similarities(words, self.landmarks) @ self.weights + self.bias if self.landmarks else np.zeros(len(words))

    def probability(self, decision: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * decision + self.offset, -50, 50)))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = [sorted(set(words_in(t))) for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"])


def _telling(in_toxic, in_clean, toxic: int, clean: int):
    """Whether words are in ``RATIO`` times as large a share of the toxic texts as of the clean ones."""
    return in_toxic * clean >= RATIO * in_clean * toxic


def _landmarks(toxic: list[frozenset[str]], clean: list[frozenset[str]]) -> list[str]:
    """Telling words, none much like another: the frequent ones, and then more until each toxic text has a word like one.

    Of the latter, a word that only one of the texts left has is taken where it is the
    text's only telling one; among several, nothing says which of them is the insult.
    """
    here, elsewhere = (Counter(w for bag in bags for w in bag) for bags in (toxic, clean))
    telling = {w for w, n in here.items() if len(w) >= LENGTH and _telling(n, elsewhere[w], len(toxic), len(clean))}
    # Rarer words may go with an insult in all copies of one text.
    frequent = {w for w in telling if here[w] >= max(5, len(toxic) / 50)}
    left, chosen = [bag & telling for bag in toxic], []
    while frequent or (left := [bag for bag in left if bag]):
        gains = Counter({w: here[w] for w in frequent}) or Counter(w for bag in left for w in bag)
        alone = {w for bag in left if len(bag) == 1 for w in bag}
        word = min((w for w, n in gains.items() if n > 1 or w in alone), key=lambda w: (-gains[w], w), default=None)
        if word is None:
            break
        chosen.append(word)
        words = sorted(set(gains).union(*left))
        near = dict(zip(words, similarities(words, [word])[:, 0].tolist())) | {word: 1.0}
        frequent = {w for w in frequent if near[w] < ALIKE / 2}
        left = [bag for bag in left if all(near[w] < ALIKE for w in bag)]
    return chosen


def _machine(features: np.ndarray, labels: np.ndarray, texts: np.ndarray, penalty: float = 1e-3, steps: int = 2000) -> tuple[np.ndarray, float]:
    """A linear support vector machine by averaged subgradient steps.

    Both classes weigh the same, and within them words weigh as the ``texts`` they are in.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    y = np.where(labels, 1.0, -1.0)
    share = texts * np.where(labels, 0.5 / max(texts[labels].sum(), 1), 0.5 / max(texts[~labels].sum(), 1))
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        missed = y * (x @ w) < 1
        w -= (penalty * w - (share * y * missed) @ x) / (penalty * (t + 100))
        if t > steps // 2:
            mean += w / (steps - steps // 2)
    return mean[:-1], float(mean[-1])


def _calibrate(decisions: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by Newton steps."""
    x, beta = np.stack([decisions, np.ones_like(decisions)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-3 * weights.sum() * beta * [1, 0]
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3 * weights.sum()
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(beta[0], 1e-3)), float(beta[1])


def train(labelled: DataFrame, rows_per_class: int = 2000, rounds: int = 3) -> ToxicityModel:
    """Learns from ``labelled(text, toxic)``, ``toxic`` being 0 or 1; rows with a null are passed over.

    The machine is fitted where the job starts, on a pseudorandom choice of about
    ``rows_per_class`` different texts of each class. Where a class has no text with a
    word, nothing can be told apart, and every text scores the share of toxic ones.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    return _fit(*different_texts(labelled, "toxic", rows_per_class), rounds)


def train_by_id(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000, rounds: int = 3) -> ToxicityModel:
    """As ``train``, for ``docs(doc_id, text)`` whose labels are in ``labels(doc_id, toxic)``."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return _fit(*different_documents(texts, known, "toxic", rows_per_class), rounds)


def _fit(chosen: DataFrame, counts: dict[int, int], rounds: int) -> ToxicityModel:
    """Fits the machine to the ``chosen`` texts; ``counts`` has the labelled rows of each class."""
    rows = {(r.toxic, frozenset(r.words)) for r in chosen.mapInArrow(_word_sets, "toxic int, words array<string>").toLocalIterator() if any(r.words)}
    clean, toxic = ([bag for _, bag in sorted((sorted(bag), bag) for k, bag in rows if k == label)] for label in (0, 1))
    if not clean or not toxic:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return ToxicityModel([], np.zeros(0, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))

    marks = _landmarks(toxic, clean) or sorted(max(toxic, key=len))[:1]
    values, vectors = np.linalg.eigh(similarities(marks, marks).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    bags = [*toxic, *clean]
    words = sorted(set().union(*bags))
    place = {w: i for i, w in enumerate(words)}
    features = similarities(words, marks) @ whiten
    members = [np.array([place[w] for w in sorted(bag)]) for bag in bags]
    is_toxic = np.arange(len(bags)) < len(toxic)
    in_clean = np.bincount(np.concatenate(members[len(toxic) :]), minlength=len(words))
    in_toxic = np.bincount(np.concatenate(members[: len(toxic)]), minlength=len(words))
    mostly_toxic = _telling(in_toxic, in_clean, len(toxic), len(clean))
    decisions = features @ (whiten @ np.ones(len(marks)))
    telling, hard = {place[w] for w in marks}, set()
    for _ in range(rounds):
        witnesses = np.array([m[np.argmax(decisions[m])] for m in members])
        hard |= {w for w in witnesses[~is_toxic].tolist() if not mostly_toxic[w]} - telling
        used = np.array(sorted(telling) + sorted(hard))
        positive = np.arange(len(used)) < len(telling)
        weights, bias = _machine(features[used], positive, np.where(positive, in_toxic[used], in_clean[used]))
        decisions = features @ weights + bias
        telling |= {w for w in np.flatnonzero((decisions > 0) & mostly_toxic).tolist() if w not in hard}
    best = np.array([decisions[m].max() for m in members])
    prior = np.where(is_toxic, counts[1] / len(toxic), counts[0] / len(clean))
    return ToxicityModel(marks, (whiten @ weights).astype(np.float32), bias, *_calibrate(best, is_toxic, prior / prior.mean()))


def _scored(model: ToxicityModel, most_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, least = {}, float(model.bias)
        for batch in slices(batches, "text"):
            texts = [words_in(t) for t in batch.column("text").to_pylist()]
            if len(known) > most_words:
                known = {}
            new = list(set().union(*texts).difference(known))
            known.update(zip(new, model.decisions(new).tolist()))
            best = np.array([max(map(known.__getitem__, words), default=least) for words in texts])
            yield batch.append_column("score", pa.array(model.probability(best).astype(np.float64)))

    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, to each row of ``docs``, by its whole ``text``.

    A null or empty text gets the score of a word that is like no insult. Other columns
    are kept; an earlier ``score`` is replaced.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"]).withColumn("text", F.col("text").cast("string"))
    schema = kept.select("*", F.lit(0.0).alias("score")).schema
    for column in schema:
        column.nullable = True
    return kept.mapInArrow(_scored(model, 400_000), schema)
