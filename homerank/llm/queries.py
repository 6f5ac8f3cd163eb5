"""Runnable queries over the tables of one folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homerank.llm import (exact_dedup, graph_search, lattice_score, line_dedup, near_vectors, ngram_join, packing,
                          personal_data, piece_encoding, repeats, toxicity)

#: Texts with this toxicity score or more count as toxic.
TOXIC = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def share(remainder_of: int) -> Column:
    """Remainder of the CRC-32 of a document's id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % remainder_of


def vocabulary(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, the same on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal apart from white space."""
    return exact_dedup.find_copies(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), vocabulary("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return line_dedup.remove_common_lines(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    held_out = share(4) == 2
    return (toxicity.score_toxicity(documents(spark, data_dir), labels(spark, data_dir).where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: 85 % of their 4-word n-grams in common."""
    return ngram_join.similar_documents(documents(spark, data_dir), size=4, percent=85).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    return repeats.remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return graph_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label and their groups."""
    return near_vectors.link_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), threshold=0.98)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh is held out of training."""
    docs, held_out = documents(spark, data_dir), share(7) == 2
    return (lattice_score.score_documents(docs, ~held_out, vocabulary("piece_bpe_32k.model"))
            .withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in pieces, with merge-dropout, and whether they decode to it."""
    path, docs = vocabulary("piece_bpe_32k.model"), documents(spark, data_dir)
    return piece_encoding.encode_and_check(docs, path, dropout=0.1, seed=1)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as ``kind:start:end`` lists."""

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.transform("strict", lambda s: s.kind)
    return personal_data.find_personal_data(documents(spark, data_dir)).select(
        "doc_id", *[(F.size("strict") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
                    for kind in personal_data.KINDS],
        F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
