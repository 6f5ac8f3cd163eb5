"""Remove boilerplate lines: lines that appear on many sites."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from homerank.operators.joins import broadcast_if_small
from homerank.session import stage

#: Sketches with 2**10 registers are off by 3.3 % (one standard deviation).
REGISTERS = 10
DOUBT = 0.1


def text_lines(docs: DataFrame, site: str) -> DataFrame:
    """doc_id, pos, site and two hashes of each line that isn't blank."""
    line = F.btrim("line", F.lit(" \t\r\f\v"))
    return (docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .where(line != "")
            .select("doc_id", "pos", "site", F.xxhash64(line).alias("k1"),
                    F.xxhash64(F.lit(1), line).alias("k2")))


def common_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Lines on at least ``min_sites`` sites: their hashes and ``first``, the
    smallest (doc_id, pos) where they stand.

    A sketch per line, merged by aggregation, estimates its number of sites.
    Where the estimate is too near the threshold to decide, sites are counted.
    """
    lines = text_lines(docs, site)
    spread = stage(
        lines.groupBy("k1", "k2")
        .agg(F.hll_sketch_agg("site", F.lit(REGISTERS)).alias("sketch"), F.min(F.struct("doc_id", "pos")).alias("first"))
        .withColumn("sites", F.hll_sketch_estimate("sketch")).drop("sketch")
        .where(F.col("sites") >= min_sites * (1 - DOUBT)), "line-spread")
    clear = F.col("sites") > min_sites * (1 + DOUBT)
    doubtful = spread.where(~clear)
    counted = (lines.join(broadcast_if_small(doubtful.select("k1", "k2", "first")), ["k1", "k2"])
               .select("k1", "k2", "site", "first").distinct()
               .groupBy("k1", "k2").agg(F.count("*").alias("sites"), F.min("first").alias("first"))
               .where(F.col("sites") >= min_sites))
    return spread.where(clear).select("k1", "k2", "first").unionByName(counted.select("k1", "k2", "first"))


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(text, dropped):
        if dropped is None:
            return text
        out = set(dropped)
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in out])

    return pd.Series([cut(*pair) for pair in zip(text, dropped)], dtype=object)


def remove_common_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` with its columns and rows, where a line that appears on at least
    ``min_sites`` sites is kept only where it stands first (smallest doc_id,
    then position), and an added column ``lines_removed``.

    Lines are compared without surrounding white space; blank lines stay.  A null
    site counts as one site.  Null and empty texts don't change.  Rows that
    repeat a doc_id are treated as one document.
    """
    common = stage(common_lines(docs, min_sites, site), "common-lines")
    spare = "_" * max(map(len, docs.columns))  # begins names that no column has
    doc, places = f"{spare}doc", f"{spare}places"
    lines = text_lines(docs, site)
    dropped = (lines.join(broadcast_if_small(common), ["k1", "k2"])
               .where(F.struct("doc_id", "pos") != F.col("first"))
               .groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("pos").alias(places)))
    joined = docs.drop("lines_removed").join(dropped, F.col("doc_id") == F.col(doc), "left")
    removed = F.greatest(F.size(places), F.lit(0)).cast("long")
    return (joined.withColumns({"text": without_lines("text", places), "lines_removed": removed})
            .drop(doc, places))
