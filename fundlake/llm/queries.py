"""The corpus operators applied to whole stored tables, one ``(spark, tables_dir)`` function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fundlake.llm import filter_audit, language_id, mixing, packing, piece_encoding, quality_rules, repeated_passages, shingle_join, token_counts, toxicity, vector_search
from fundlake.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _fold(parts: int) -> Column:
    """A document's fold out of ``parts``, which follows from its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of 50 or more words that occur elsewhere too."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), model_file())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return mixing.taken_words(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    model = toxicity.train_by_id(docs, labels)
    return toxicity.score(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four of five folds."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(_fold(5) != 0))
    return language_id.predict(docs.select("doc_id", "text"), model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = piece_encoding.decode(piece_encoding.encode(docs, model_file()), model_file())
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the current quality policy."""
    entries = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", quality_rules.rejects("base").alias("base_failed"), (~quality_rules.rejects("v1")).alias("kept"), "failed")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their shingles."""
    return shingle_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or of its pieces, in training sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    placed = packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary, with_ids=False)
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five corpus filters removes in every order in which they can run."""
    return filter_audit.filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
