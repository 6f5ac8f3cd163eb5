"""Explicit-schema readers for the crawl's landed tables.

Every table is read with its declared schema so that a changed file fails
loudly instead of being re-inferred, and so Spark never has to touch the data
to learn its shape.  Filters and projections applied on the returned
DataFrames reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from homerank import schemas

TABLE_SCHEMAS = {
    "listing_pages": schemas.LISTING_PAGES,
    "crawl_runs": schemas.CRAWL_RUNS,
    "seen_marks": schemas.SEEN_MARKS,
    "search_profiles": schemas.SEARCH_PROFILES,
    "postal_areas": schemas.POSTAL_AREAS,
    "transit_stops": schemas.TRANSIT_STOPS,
    "property_kinds": schemas.PROPERTY_KINDS,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or directory) with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The landed tables of one data directory, ``<base>/<name>.parquet``."""

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def listing_pages(self) -> DataFrame:
        return self.read("listing_pages")

    @property
    def crawl_runs(self) -> DataFrame:
        return self.read("crawl_runs")

    @property
    def seen_marks(self) -> DataFrame:
        return self.read("seen_marks")

    @property
    def search_profiles(self) -> DataFrame:
        return self.read("search_profiles")

    @property
    def postal_areas(self) -> DataFrame:
        return self.read("postal_areas")

    @property
    def transit_stops(self) -> DataFrame:
        return self.read("transit_stops")

    @property
    def property_kinds(self) -> DataFrame:
        return self.read("property_kinds")
