"""SentencePiece encoding and decoding of whole texts, giant ones in parallel.

Encoding looks for the pieces whose scores add up highest. A giant text is split into
chunks. A piece may reach from one chunk into the next, so each chunk yields a matrix:
the best score from every offset at which it may be entered to every offset at which the
next may be. The matrices combine by max-plus products into the offsets of the best path,
and then each chunk is traced back on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from fundlake.llm.pieces import SPACE, Vocabulary
from fundlake.llm.staging import WorkTables
from fundlake.llm.words import slices

NEVER = -np.inf


class Encoder:
    """Segments texts under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def segment(self, text: str, start: int = 0, end: int | None = None) -> list[int]:
        """Token ids of the best path through ``text[start:end]``."""
        v, end = self.vocabulary, len(text) if end is None else end
        n = end - start
        best, back = [0.0] + [NEVER] * n, [0] * (n + 1)
        for i in range(n):
            at, here = start + i, best[i]
            for j in range(i + 1, min(i + v.longest, n) + 1):
                score = v.scores.get(text[at : start + j])
                if score is not None and here + score > best[j]:
                    best[j], back[j] = here + score, i
            if text[at] not in v.scores and here + v.unknown_score > best[i + 1]:
                best[i + 1], back[i + 1] = here + v.unknown_score, i
        ids: list[int] = []
        while n:
            piece = text[start + back[n] : start + n]
            ids += [v.ids[piece]] if piece in v.ids else v.unknown_tokens(piece)[::-1]
            n = back[n]
        return ids[::-1]

    def transfer(self, text: str, chunk: int) -> np.ndarray:
        """Best scores from each entry offset of the chunk ``text[:chunk]`` to each offset beyond its end.

        ``text`` goes on for up to ``longest - 1`` characters after the chunk. A last
        chunk has nothing after it, and so only offset 0 can be left by.
        """
        v, size = self.vocabulary, self.vocabulary.longest
        scores = np.full((len(text) + 1, size), NEVER)
        for i in range(min(size, chunk + 1)):
            scores[i, i] = 0.0
        for at in range(chunk):
            here = scores[at]
            for end in range(at + 1, min(at + size, len(text)) + 1):
                score = v.scores.get(text[at:end])
                if score is not None:
                    np.maximum(scores[end], here + score, out=scores[end])
            if text[at] not in v.scores:
                np.maximum(scores[at + 1], here + v.unknown_score, out=scores[at + 1])
        beyond = np.full((size, size), NEVER)
        out = scores[chunk : chunk + size].T
        beyond[:, : out.shape[1]] = out
        return beyond


def crossings(transfers: list[np.ndarray]) -> list[int]:
    """Offsets at which the best path enters each chunk, and 0 for the end of the text.

    Prefix products of the matrices are formed by doubling, as max-plus products are
    associative; the offsets follow from the last chunk to the first.
    """
    rows = [m.copy() for m in transfers]
    step = 1
    while step < len(rows):
        rows = rows[:step] + [(a[:, :, None] + b[None]).max(axis=1) for a, b in zip(rows, rows[step:])]
        step *= 2
    at = [0]
    for i in range(len(transfers) - 1, 0, -1):
        at.append(int(np.argmax(rows[i - 1][0] + transfers[i][:, at[-1]])))
    return [0, *at[::-1]] if len(transfers) > 1 else [0, 0]


def _escaped(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def _ids(values: list) -> pa.Array:
    return pa.array(values, pa.list_(pa.int32()))


def _whole(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SentencePieceProcessor(model_proto=vocabulary.model)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            ids = encoder.encode([t or "" for t in texts], num_threads=1)
            yield batch.append_column("token_ids", _ids([None if t is None else i for t, i in zip(texts, ids)]))

    return run


def _chunks(vocabulary: Vocabulary, size: int):
    """Chunks of escaped texts, each with the characters a piece may reach into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                text = _escaped(text)
                cut = [(i // size, text[i : i + size + vocabulary.longest - 1], min(size, len(text) - i)) for i in range(0, len(text), size)]
                yield pa.record_batch([pa.array([row] * len(cut)), *map(pa.array, zip(*cut))], names=["row", "chunk", "text", "n"])

    return run


def _transfers(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slices(batches, "text"):
            found = [encoder.transfer(t, n).tobytes() for t, n in zip(batch.column("text").to_pylist(), batch.column("n").to_pylist())]
            yield pa.record_batch([batch.column("row"), batch.column("chunk"), pa.array(found, pa.binary())], names=["row", "chunk", "transfer"])

    return run


def _crossed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, parts in zip(batch.column("row").to_pylist(), batch.column("parts").to_pylist()):
                at = crossings([np.frombuffer(p["transfer"]).reshape(size, size) for p in parts])
                n = len(parts)
                yield pa.record_batch([pa.array([row] * n), pa.array(range(n), pa.int64()), pa.array(at[:n], pa.int64()), pa.array(at[1 : n + 1], pa.int64())], names=["row", "chunk", "enter", "leave"])

    return run


def _traced(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slices(batches, "text"):
            columns = (batch.column(c).to_pylist() for c in ("text", "n", "enter", "leave"))
            ids = [np.array(encoder.segment(t, a, n + b), np.int32) for t, n, a, b in zip(*columns)]
            yield pa.record_batch([batch.column("row"), batch.column("chunk"), _ids(ids)], names=["row", "chunk", "token_ids"])

    return run


def encode(docs: DataFrame, model_file: str, chunk: int = 1 << 16) -> DataFrame:
    """Adds ``token_ids`` to each row of ``docs``, which has a ``text`` column.

    An empty text has no tokens and a null text has null ids. Repeated rows and all other
    columns are kept; an earlier ``token_ids`` column is replaced. Texts of more than
    ``chunk`` characters are encoded in parallel chunks, with the same total score; where
    several segmentations have that score, another of them may be taken.
    ``model_file`` is read where the job starts.
    """
    vocabulary = Vocabulary.load(model_file)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "token_ids"]).withColumn("text", F.col("text").cast("string"))
    long = F.coalesce(F.length("text") >= chunk, F.lit(False))
    with_ids = StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType()))])
    whole = docs.where(~long).mapInArrow(_whole(vocabulary), with_ids)
    work = WorkTables(docs.sparkSession, "piece-encoding")
    giants = work.write("giants", docs.where(long).select(F.struct("*").alias("row"), "text", F.expr("uuid()").alias("key")))
    keyed = giants.select(F.col("key").alias("row"), "text")
    # A chunk is small and takes long, so the number of tasks is set here, not by size.
    spread = lambda df: df.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "chunk")
    chunks = work.write("chunks", spread(keyed.mapInArrow(_chunks(vocabulary, chunk), "row string, chunk long, text string, n long")))
    transfers = chunks.mapInArrow(_transfers(vocabulary), "row string, chunk long, transfer binary")
    parts = transfers.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", "transfer"))).alias("parts"))
    crossed = parts.mapInArrow(_crossed(vocabulary.longest), "row string, chunk long, enter long, leave long")
    traced = spread(chunks).join(spread(crossed), ["row", "chunk"]).mapInArrow(_traced(vocabulary), "row string, chunk long, token_ids array<int>")
    joined = traced.groupBy("row").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "token_ids"))), lambda x: x["token_ids"])).alias("token_ids"))
    long_rows = giants.drop("text").join(joined.withColumnRenamed("row", "key"), "key").select("row", "token_ids")
    return whole.union(long_rows.select("row.*", "token_ids"))


def _decoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.byte_ids):
            pieces[i] = bytes([value])
        for batch in batches:
            texts = []
            for ids in batch.column("token_ids"):
                raw = b"".join(map(pieces.__getitem__, ids.values.to_pylist())) if ids.is_valid else None
                texts.append(None if raw is None else raw[1:].decode(errors="replace"))
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return run


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text that each row's ``token_ids`` stand for; null for null ids.

    Texts come back as they were encoded. Other columns are kept.
    """
    kept = tokens.select(*[F.col(f"`{c}`") for c in tokens.columns if c != "decoded"])
    schema = kept.select("*", F.lit(None).cast("string").alias("decoded")).schema
    return kept.mapInArrow(_decoded(Vocabulary.load(model_file)), schema)
