"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet before the next stage reads it.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homerank.llm import line_dedup, ngram_join, packing, personal_data, toxicity
from homerank.llm.queries import TOXIC, documents, labels, vocabulary
from homerank.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble the labelled toxic ones go."""
    return toxicity.without_toxic(docs, labels(spark, data_dir), TOXIC)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that many sources share stay only where they stand first."""
    return line_dedup.remove_common_lines(docs).drop("lines_removed")


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return ngram_join.one_of_each(docs)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data gives way to the name of its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 4096."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("similar documents", drop_similar),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
