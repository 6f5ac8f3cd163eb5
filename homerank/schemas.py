"""Table schemas: the single source of truth for every table read or written.

Rows are always written with ``select(*SCHEMA.fieldNames())`` and read back
with the explicit schema, never positionally.
"""

from pyspark.sql import types as T

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("trigger", T.StringType()),
])

SEEN_MARKS = T.StructType([
    T.StructField("mark_id", T.LongType()),
    T.StructField("marked_at", T.TimestampNTZType()),
    T.StructField("id_text", T.StringType()),
])

SEARCH_PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("zip_codes", T.ArrayType(T.StringType())),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_rooms", T.IntegerType()),
    T.StructField("min_m2", T.IntegerType()),
    T.StructField("min_total_score", T.DoubleType()),
    T.StructField("min_build_year", T.IntegerType()),
    T.StructField("energy_classes", T.ArrayType(T.StringType())),
    T.StructField("min_lot_size", T.IntegerType()),
    T.StructField("min_basement_size", T.IntegerType()),
    T.StructField("show_seen", T.BooleanType()),
    T.StructField("same_city_only", T.BooleanType()),
])

POSTAL_AREAS = T.StructType([
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

TRANSIT_STOPS = T.StructType([
    T.StructField("stop_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

PROPERTY_KINDS = T.StructType([
    T.StructField("kind_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

# The 23 columns of the raw listings table, in table order.
LISTING = T.StructType([
    T.StructField("ouId", T.LongType()),
    T.StructField("address_text", T.StringType()),
    T.StructField("house_number", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("rooms", T.DoubleType()),
    T.StructField("m2", T.DoubleType()),
    T.StructField("built", T.DoubleType()),
    T.StructField("m2_price", T.IntegerType()),
    T.StructField("days_on_market", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("energy_class", T.StringType()),
    T.StructField("lot_size", T.DoubleType()),
    T.StructField("price_change_percent", T.DoubleType()),
    T.StructField("is_foreclosure", T.BooleanType()),
    T.StructField("basement_size", T.DoubleType()),
    T.StructField("open_house", T.StringType()),
    T.StructField("image_urls", T.ArrayType(T.StringType())),
    T.StructField("property_type_id", T.IntegerType()),
    T.StructField("property_type_name", T.StringType()),
    T.StructField("loaded_at_utc", T.TimestampNTZType()),
])

# Where a listing row came from: crawl, page and 0-based position on the page.
SOURCE = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

EXTRACTED = T.StructType(SOURCE.fields + LISTING.fields)

SCORE_COLUMNS = [
    "score_energy", "score_train_distance", "score_lot_size", "score_house_size",
    "score_price_efficiency", "score_build_year", "score_basement", "score_days_market",
]

# The 31 columns of the scored listings table, in table order.
SCORED = T.StructType([
    T.StructField("address_text", T.StringType()),
    T.StructField("house_number", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("m2", T.IntegerType()),
    T.StructField("m2_price", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("built", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("days_on_market", T.IntegerType()),
    T.StructField("is_in_zip_code_city", T.BooleanType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("energy_class", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("price_change_percent", T.DoubleType()),
    T.StructField("is_foreclosure", T.BooleanType()),
    T.StructField("basement_size", T.IntegerType()),
    T.StructField("open_house", T.StringType()),
    T.StructField("image_urls", T.ArrayType(T.StringType())),
    T.StructField("ouId", T.LongType()),
] + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS] + [
    T.StructField("total_score", T.DoubleType()),
])

SEEN = T.StructType([
    T.StructField("ouId", T.LongType()),
    T.StructField("seen_at", T.TimestampNTZType()),
])

REJECTS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("element", T.StringType()),
])


def names(schema: T.StructType) -> list[str]:
    return list(schema.fieldNames())
