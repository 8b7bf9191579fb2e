"""Prepares a corpus for training a language model: from raw documents to token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundlake.llm import language_id, mixing, piece_encoding, repeated_passages, shingle_join
from fundlake.llm.queries import model_file
from fundlake.llm.staging import WorkTables
from fundlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told, by a model that their own labels train."""
    return language_id.known_language(docs, language_id.train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    groups = shingle_join.near_duplicates(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return repeated_passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all sources by their weights, one row per document and pass."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents as token ids, with their lengths in tokens."""
    encoded = piece_encoding.encode(docs.select("doc_id", "source", "text"), model_file())
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; each one's result is written and read again."""
    work = WorkTables(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.write(name, stage(spark, docs, tables_dir))
    return docs
