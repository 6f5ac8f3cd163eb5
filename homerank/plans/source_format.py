"""Watch over the source's format: which fields arrive with which JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerank.functions import json_values as J
from homerank.operators.joins import broadcast_if_small
from homerank.plans import extract
from homerank.session import stage


def json_type(value: Column) -> Column:
    """string, number, boolean, null, object or array."""
    kind = J.json_type(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def field_types(pages: DataFrame) -> DataFrame:
    """Per crawl, field and JSON type: the number of listing elements that have
    it (``hits``).  The row without a field counts the crawl's elements."""
    elements = extract.element_rows(pages, ("page_id", "crawl_id")).select(
        "crawl_id", F.try_variant_get("e", "$", "map<string,variant>").alias("values"), J.json_type(F.col("e")).alias("type"))
    objects = elements.where(F.col("type").startswith("OBJECT"))
    fields = objects.select("crawl_id", F.explode("values").alias("field", "value")).select(
        "crawl_id", "field", json_type(F.col("value")).alias("json_type"))
    total = objects.select("crawl_id", F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type"))
    return fields.unionByName(total).groupBy("crawl_id", "field", "json_type").agg(F.count("*").alias("hits"))


def source_fields(objects: DataFrame) -> DataFrame:
    """One row per listing and field of its source object (ouId, ``source`` as VARIANT):
    the field's name, JSON type and value, texts as they are and others as JSON."""
    fields = objects.select("ouId", F.explode(F.try_variant_get("source", "$", "map<string,variant>")).alias("field", "item"))
    typed = fields.withColumn("json_type", json_type(F.col("item")))
    value = F.when(F.col("json_type") == "string", J.as_string(F.col("item"))).when(F.col("json_type") != "null", F.to_json("item"))
    return typed.select("ouId", "field", "json_type", value.alias("value"))


def format_changes(pages: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per crawl, every field and type of its listing elements or of those of
    the crawl before, and whether it ``appeared`` or ``vanished`` since."""
    counts = stage(field_types(pages), "field-types")
    # One row per crawl with listing elements: a few hundred.
    in_time = Window.orderBy("started_at", "crawl_id")
    crawls = broadcast_if_small(stage(
        counts.where("field is null").join(crawl_runs.select("crawl_id", "started_at"), "crawl_id")
        .select("crawl_id", F.col("hits").alias("elements"), F.lag("crawl_id").over(in_time).alias("before"),
                F.lead("crawl_id").over(in_time).alias("after")), "crawls"))
    found = counts.where("field is not null").join(crawls, "crawl_id")
    now = found.select("crawl_id", "field", "json_type", "hits", F.lit(0).alias("had"))
    earlier = found.where("after is not null").select(
        F.col("after").alias("crawl_id"), "field", "json_type", F.lit(0).alias("hits"), F.lit(1).alias("had"))
    pairs = now.unionByName(earlier).groupBy("crawl_id", "field", "json_type").agg(
        F.sum("hits").alias("hits"), F.max("had").alias("had"))
    change = (F.when(F.col("before").isNull(), None).when(F.col("hits") == 0, "vanished").when(F.col("had") == 0, "appeared"))
    return pairs.join(crawls, "crawl_id").select("crawl_id", "field", "json_type", "elements", "hits", change.alias("change"))
