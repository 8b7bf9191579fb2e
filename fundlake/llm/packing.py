"""Packs tokenised documents into training sequences of a fixed length.

Documents up to the sequence length stay whole; only longer ones are cut. Sequences are
planned on the histogram of lengths alone (``bin_completion``), which has at most one
entry for each length. Spark then deals the pieces to the planned places: each piece is
numbered among those of its length, and a range of numbers stands for a place.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from fundlake.llm.bin_completion import pack
from fundlake.llm.staging import WorkTables
from fundlake.llm.words import slices

# Tasks receive these functions by value, so executors need no installed package.
for _module in (__name__, slices.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])

# How byte-level merge vocabularies cut a text before they merge: contractions, then runs
# of letters, of numbers, of other signs, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{1000}")
PIECES = "doc_id {}, piece int, start long, length int, ids_crc32 long, part int, nth long, token_ids array<int>"


def _vocabulary(path: str) -> dict[bytes, int]:
    """Ids of the byte strings in a vocabulary file, which writes each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return {bytes(byte[c] for c in token): i for token, i in tokens.items() if all(c in byte for c in token)}


class _Encoder:
    """Token ids of a text; names of special tokens in it are ordinary text."""

    def __init__(self, path: str):
        self.path = path
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=_vocabulary(path), special_tokens={})
        self.patient: Tokenizer | None = None

    def __call__(self, text: str) -> np.ndarray:
        if len(text) < 1000 or not LONG_GAP.search(text):
            return self.fast.encode_to_numpy(text)
        # the fast encoder's matcher runs out of stack in very long white space
        if self.patient is None:
            self.patient = Tokenizer.from_file(self.path)
            self.patient.encode_special_tokens = True
        return np.asarray(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Every document's token ids and the end token, cut into pieces of at most ``capacity`` ids.

    Of a cut document only the first piece may be shorter. A null text counts as empty and
    gives the end token alone; equal ``doc_id`` values are separate documents. ``part`` and
    ``nth`` number the pieces of one length within a task. ``token_ids`` is null unless
    ``with_ids``.
    """
    schema = PIECES.format(docs.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = _Encoder(vocabulary), Counter(), TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            rows, places = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    own = ids[start:end]
                    rows.append((piece, start, len(own), zlib.crc32(own), part, seen[len(own)], own if with_ids else None))
                    places.append(row)
                    seen[len(own)] += 1
                    start, end = end, end + capacity
            types = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(places, pa.int64())), *columns], schema_names)

    schema_names = [field.split()[0] for field in PIECES.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _places(plan: Counter[tuple[int, ...]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and filling: the numbers it takes, its first sequence, its items a sequence, and their offset."""
    taken: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for filling, sequences in sorted(plan.items()):
        offset = 0
        for length, each in Counter(filling).items():
            rows.append((length, taken[length], taken[length] + each * sequences, first, each, offset))
            taken[length] += each * sequences
            offset += each * length
        first += sequences
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces: as few sequences as the search finds, without gaps.

    ``pieces`` comes from a written table of ``tokenized_pieces``. The plan has a few
    entries for each length, so the table of places is small enough to broadcast whatever
    the number of pieces. No rows give no rows.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(_places(pack(counts, capacity)), "length int, low long, high long, first long, each int, at int")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    here = (numbered.length == places.length) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    index = F.col("number") - F.col("low")
    placed = numbered.join(F.broadcast(places), here).withColumns({
        "sequence_id": F.col("first") + F.floor(index / F.col("each")),
        "offset": F.col("at") + (index % F.col("each")) * numbered.length,
    })
    return placed.select(*[numbered[c] for c in pieces.columns if c not in ("part", "nth")], "sequence_id", F.col("offset").cast("long").alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    Columns: ``doc_id, piece, start, length, ids_crc32, token_ids, sequence_id, offset``.
    ``sequences`` joins the pieces to whole sequences.
    """
    work = WorkTables(docs.sparkSession, "packing")
    return pack_pieces(work.write("pieces", tokenized_pieces(docs, vocabulary, capacity, end_id, with_ids)), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, ``(sequence_id, token_ids, n_documents)``, from placed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    whole = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return whole.select("sequence_id", F.flatten("parts.token_ids").alias("token_ids"), F.size("parts").alias("n_documents"))
