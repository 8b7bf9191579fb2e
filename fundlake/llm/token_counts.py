"""Number of tokens per document, with a trie that shares work between words.

Distinct pre-tokens are inserted in a trie. Each node holds the best unigram score of the
prefix it stands for and that segmentation's number of tokens, computed once from the
nodes above it. Words that begin alike share those scores, and a word's count is what is
stored where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundlake.llm.pieces import SPACE, Remembered, ScoreTrie, Vocabulary
from fundlake.llm.words import slices


def _counts(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ScoreTrie(vocabulary)
        known = Remembered(trie.count)
        for batch in slices(batches, "text"):
            counts = []
            for text in batch.column("text").to_pylist():
                units = vocabulary.units.finditer(SPACE + text.replace(" ", SPACE)) if text else ()
                counts.append(sum(known[unit[0]] for unit in units))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return run


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Counts the tokens that each text has under the model's best unigram segmentation.

    Returns ``doc_id`` and ``n_tokens`` for each row of ``docs(doc_id, text)``, repeated
    rows included. Null and empty texts have no tokens; other columns are ignored.
    ``model_file`` is read where the job starts. What a task remembers is bounded.
    """
    vocabulary = Vocabulary.load(model_file)
    if not vocabulary.splits_at_spaces:
        raise ValueError("the model has pieces that go across spaces")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_counts(vocabulary), f"doc_id {kind}, n_tokens long")
