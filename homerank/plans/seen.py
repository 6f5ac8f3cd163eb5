"""The seen list: listing keys a user marked as already looked at.

Users type keys separated by commas.  Tokens are trimmed, empty ones are
dropped, and reading stops at the first token that is not an integer (the
tokens before it still count).  The seen table keeps, per key, the time it
was first marked: merging marks takes the earliest time, so any batching or
order of the marks gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerank import schemas
from homerank.functions import text

TOKEN_PATTERN = r"^[+-]?[0-9]+$"


def parse_seen_ids(seen_marks: DataFrame) -> DataFrame:
    """mark_id, marked_at, ord (1-based among non-empty tokens), ouId.

    All per-mark work is array functions on the mark's own row; only the
    removal of stored copies of a mark shuffles (on mark_id).
    """
    marks = seen_marks.dropDuplicates(["mark_id"])
    tokens = F.filter(F.transform(F.split(F.col("id_text"), ","), lambda t: text.strip_space(t)),
                      lambda t: F.length(t) > 0)
    values = F.transform(tokens, lambda t: F.when(t.rlike(TOKEN_PATTERN), t.try_cast("bigint")))
    first_bad = F.array_position(F.transform(values, lambda v: v.isNull()), F.lit(True))
    counted = F.when(first_bad == 0, values).otherwise(F.slice(values, 1, (first_bad - 1).cast("int")))
    return (marks.where(F.col("id_text").isNotNull())
            .select("mark_id", "marked_at", F.posexplode(counted).alias("pos", "ouId"))
            .select("mark_id", "marked_at", (F.col("pos") + 1).cast("int").alias("ord"), "ouId"))


def seen_from_marks(parsed: DataFrame) -> DataFrame:
    """One row per key with the earliest time it was marked."""
    return parsed.groupBy("ouId").agg(F.min("marked_at").alias("seen_at"))


def merge_seen(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert marks into the seen table; an existing key keeps its earlier
    time, so re-marking never refreshes it."""
    both = stored.select(*schemas.names(schemas.SEEN)).unionByName(
        incoming.select(*schemas.names(schemas.SEEN)))
    return both.groupBy("ouId").agg(F.min("seen_at").alias("seen_at"))


def with_seen_flag(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """``is_seen`` per listing, never null.  The seen list is joined by key;
    keys that match no listing add no rows."""
    flags = seen.select("ouId", F.lit(True).alias("_seen")).dropDuplicates(["ouId"])
    return (listings.join(flags, "ouId", "left")
            .withColumn("is_seen", F.coalesce(F.col("_seen"), F.lit(False)))
            .drop("_seen"))
