"""Extraction: landed result pages → typed, validated listing rows.

A landed page carries the site's state document inside
``<script id="app-state">``, JSON with every ``"`` written as ``&q;``.  Its
``search-service-perform.results`` array holds one JSON object per listing.

The crawl walks pages 1, 2, … of one (zip code, property type) until a page
yields nothing, so a page only counts when every page before it in its walk
exists and yields a kept listing.  Listing elements are typed once per element
(inside ``transform`` on the page's array, before any shuffle), the walk rule
runs as window functions over one hash exchange on the walk key, and kept rows
and rejects are then exploded from the same rows.

Nothing here leaves the JVM: JSON is decoded with ``try_parse_json`` into
VARIANT values and read with ``variant_get``; no Python UDF is involved.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homerank import schemas
from homerank.functions import json_values as J
from homerank.functions import text
from homerank.operators.joins import broadcast_if_small
from homerank.session import stage


# Opening tag of the state script: a <script> element whose id attribute is
# app-state (quoted or not).
_STATE_TAG = (
    r"<script\b[^>]*?\sid\s*=\s*(?:\"app-state\"|'app-state'|app-state(?=[\s/>]))[^>]*>"
)
STATE_ELEMENT = "(?is)" + _STATE_TAG
SCRIPT_END = "</script>"
# Quote encoding used inside the state document.
QUOTE_ENTITY = "&q;"

SEARCH_RESULTS_PATH = '$["search-service-perform"]["results"]'

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["missing_street_or_city", "bad_value", "missing_zip_or_price", "foreclosure"]

# Fields cast to DOUBLE: output column and source key.
DOUBLE_FIELDS = [
    ("price", "price"),
    ("rooms", "rooms"),
    ("m2", "size"),
    ("built", "buildYear"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("lot_size", "lotSize"),
    ("price_change_percent", "priceChangePercentTotal"),
    ("basement_size", "basementSize"),
]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# --------------------------------------------------------------------------
# Page level
# --------------------------------------------------------------------------

def _url_param(url: Column, name: str) -> Column:
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(name))


def _int_param(url: Column, name: str) -> Column:
    raw = _url_param(url, name)
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))


def with_page_keys(pages: DataFrame) -> DataFrame:
    """Add ``zip_code`` (text), ``property_type`` and ``page_no`` from the URL.

    Query parameters are matched by exact name in any order; an absent
    parameter, or a non-integer for the two integer keys, gives null.
    """
    url = F.col("url")
    return pages.withColumns({
        "zip_code": _url_param(url, "zipCodes"),
        "property_type": _int_param(url, "propertyType"),
        "page_no": _int_param(url, "page"),
    })


def _state_tag(html: Column) -> Column:
    """The text of the opening tag, null without one."""
    return F.regexp_substr(html, F.lit(STATE_ELEMENT))


def has_state(html: Column) -> Column:
    """True when the HTML holds a script element with id ``app-state``."""
    return F.coalesce(_state_tag(html).isNotNull(), F.lit(False))


def _state_body(html: Column) -> Column:
    """Text of the first ``app-state`` script up to the next ``</script>``.

    The regular expression only finds the opening tag (a short scan of the
    page head); the body, most of the page, is cut with plain searches for
    that text, which count letters alike whatever stands before it.
    """
    tag = _state_tag(html)
    rest = F.call_function("substring", html, F.call_function("locate", tag, html) + F.length(tag))
    return F.substring_index(rest, SCRIPT_END, 1)


def _decoded(body: Column) -> Column:
    return F.replace(body, F.lit(QUOTE_ENTITY), F.lit('"'))


def state_text(html: Column) -> Column:
    """The state document: the state script's text, trimmed, with ``&q;``
    decoded.  Null without one."""
    return _decoded(text.strip_space(_state_body(html)))


def results_array(state: Column) -> Column:
    """The ``results`` array of a state document as ARRAY<VARIANT>.

    Null unless the state is valid JSON, an object, holding an object under
    ``search-service-perform`` whose ``results`` is an array.
    """
    return F.try_variant_get(F.try_parse_json(state), SEARCH_RESULTS_PATH, "array<variant>")


def page_results(html: Column) -> Column:
    """:func:`results_array` of a page's state document.  The parser stops at the
    end of the document, so the space behind it need not be trimmed, which
    would take a walk over the whole text."""
    return results_array(_decoded(F.ltrim(_state_body(html), F.lit(text.WHITE_SPACE_CHARS))))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id.  Copies of a landed page are identical rows, so
    any one represents it; the aggregate keeps one per key map-side."""
    return pages.dropDuplicates(["page_id"])


def page_keys(pages: DataFrame) -> DataFrame:
    """page_id, crawl_id, fetched_at, zip_code, property_type, page_no, has_state."""
    keyed = with_page_keys(pages).select(
        "page_id", "crawl_id", "fetched_at", "zip_code", "property_type", "page_no",
        has_state(F.col("html")).alias("has_state"),
    )
    return distinct_pages(keyed)


def page_state(pages: DataFrame) -> DataFrame:
    """page_id and its decoded-quote state document (null when absent)."""
    return distinct_pages(pages.select("page_id", state_text(F.col("html")).alias("state")))


# --------------------------------------------------------------------------
# Element level
# --------------------------------------------------------------------------

LISTING_KEYS = [
    "ouId", "street", "city", "zipCode", "price", "rooms", "size", "buildYear",
    "squaremeterPrice", "daysForSale", "latitude", "longitude", "energyClass", "lotSize",
    "priceChangePercentTotal", "isForeclosure", "basementSize", "openHouse", "images",
]
DETAIL_KEYS = ["id", "agentRegId", "agentDisplayName", "createdDate", "lastSeen", "downPayment"]


def element_rows(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per element of every distinct decoding page: the ``keep`` columns
    of its page, pos and the element ``e`` as VARIANT."""
    decoded = distinct_pages(pages.select(
        *keep, page_results(F.col("html")).alias("results")))
    return (decoded.select(*keep, F.posexplode("results").alias("pos", "e"))
            .withColumn("pos", F.col("pos").cast("int")))


def listing_elements(pages: DataFrame) -> DataFrame:
    """One row per element of every decoding page's results array."""
    rows = element_rows(pages).withColumn("f", J.fields(F.col("e"), ["ouId"]))
    return rows.select("page_id", "pos", F.to_json("e").alias("element"),
                       J.integer_or_digits(F.col("f.ouId")).alias("ou_id"))


def _field(key: str) -> Column:
    return F.col("f")[key]


@functools.cache
def _primitives(with_details: bool = False) -> dict[str, Column]:
    """Per-key values read from the ``f`` struct (see ``J.fields``)."""
    out = {
        "_street_ok": J.is_string(_field("street")) & (F.length(J.as_string(_field("street"))) > 0),
        "_city_ok": J.is_string(_field("city")) & (F.length(J.as_string(_field("city"))) > 0),
        "_street": J.as_string(_field("street")),
        "_city": J.as_string(_field("city")),
        "_ou_present": J.present(_field("ouId")),
        "_ou": J.lenient_integer(_field("ouId")),
        "zip_code": (F.when(~J.present(_field("zipCode")), F.lit(""))
                     .when(J.is_null(_field("zipCode")), F.lit("None"))
                     .otherwise(J.as_number_text(_field("zipCode")))),
        "m2_price": F.when(J.present(_field("squaremeterPrice")), J.as_int(_field("squaremeterPrice")))
                     .otherwise(F.lit(0)),
        "days_on_market": F.when(J.present(_field("daysForSale")), J.as_int(_field("daysForSale")))
                           .otherwise(F.lit(0)),
        "energy_class": F.when(J.present(_field("energyClass")), J.as_string(_field("energyClass")))
                         .otherwise(F.lit("")),
        "open_house": F.when(J.present(_field("openHouse")), J.as_string(_field("openHouse")))
                       .otherwise(F.lit("")),
        "is_foreclosure": J.truthy(_field("isForeclosure")),
        "_images_null": J.is_null(_field("images")),
        "_images_present": J.present(_field("images")),
        "_images": F.try_variant_get(_field("images"), "$", "array<struct<url:variant>>"),
    }
    for col, key in DOUBLE_FIELDS:
        out[f"_{col}_present"] = J.present(_field(key))
    # One expression for all of them: written out nine times, it made the
    # generated method too long for the JVM to compile.
    out["_doubles"] = F.transform(F.array(*[_field(key) for _, key in DOUBLE_FIELDS]), J.as_double)
    if with_details:
        out.update(listing_detail_fields())
    return out


@functools.cache
def _validated() -> dict[str, Column]:
    """Address split and the bad-value test, on the primitive columns."""
    bad = (F.col("_ou_present") & F.col("_ou").isNull()) | F.col("_images_null")
    for col, _ in DOUBLE_FIELDS:
        bad = bad | (F.col(f"_{col}_present") & F.col(f"_{col}").isNull())
    address_ok = F.col("_street_ok") & F.col("_city_ok")
    s1, c1 = text.comma_split(F.col("_street"), F.col("_city"))
    out = {
        "address_ok": address_ok,
        "bad_value": bad,
        "_s1": F.when(address_ok, s1),
        "_c1": F.when(address_ok, c1),
        "image_urls": image_urls(F.col("_images")),
    }
    return out


@functools.cache
def _finished() -> dict[str, Column]:
    """Final typed columns: defaults for missing keys, nulls for bad rows."""
    bad = F.col("bad_value")
    out = {
        "ouId": F.when(~bad, F.when(F.col("_ou_present"), F.col("_ou")).otherwise(F.lit(0).cast("bigint"))),
        "address_text": text.transliterate_danish(text.street_name(F.col("_s1"))),
        "house_number": F.when(F.col("address_ok"), text.house_number(F.col("_s1"))),
        "house_digits": F.when(F.col("address_ok"), text.house_digits(F.col("_s1"))),
        "city": text.transliterate_danish(F.col("_c1")),
    }
    for col, _ in DOUBLE_FIELDS:
        out[col] = F.when(~bad, F.when(F.col(f"_{col}_present"), F.col(f"_{col}")).otherwise(F.lit(0.0)))
    return out


def image_urls(images: Column) -> Column:
    """URLs of the image objects with a non-empty string ``url``, in order.
    ``images`` holds structs with ``url`` as VARIANT.

    Missing images, or images that are not an array, give an empty list;
    bare strings and objects without a usable url are skipped.
    """
    def url_of(x: Column) -> Column:
        u = x["url"]
        return F.when(J.is_string(u), J.as_string(u))

    urls = F.filter(F.transform(images, url_of), lambda u: u.isNotNull() & (F.length(u) > 0))
    return F.coalesce(urls, F.array().cast("array<string>"))


VALUE_COLUMNS = ["ou_id", "zip_code", "price", "rooms", "m2", "built", "m2_price", "days_on_market",
                 "latitude", "longitude", "energy_class", "lot_size", "price_change_percent",
                 "is_foreclosure", "basement_size", "open_house", "bad_value"]


def typed(rows: DataFrame, keep: list[str], with_details: bool = False) -> DataFrame:
    """Type the element ``e`` of each row, in staged projections.

    Stage 1 casts ``e`` once to a struct of per-key VARIANTs; stage 2 reads
    each key's primitive value; stage 3 validates; stage 4 finishes the
    typed columns and decides ``kept`` / ``reason``.  Each stage refers to
    the previous one's columns, so every key is looked up and every test is
    evaluated once per element.
    """
    # The column expressions are built once per process and reused: they are
    # unresolved expressions, and building them is thousands of JVM calls.
    keys = LISTING_KEYS + (DETAIL_KEYS if with_details else [])
    s1 = rows.select(*keep, "e", J.fields(F.col("e"), keys).alias("f"))
    prim = _primitives(with_details)
    s2 = s1.select(*keep, "e", *[c.alias(n) for n, c in prim.items()])
    s2 = s2.select("*", *[F.get("_doubles", F.lit(i)).alias(f"_{col}")
                          for i, (col, _) in enumerate(DOUBLE_FIELDS)])
    val = _validated()
    s3 = s2.select("*", *[c.alias(n) for n, c in val.items()])
    fin = _finished()
    s4 = s3.select("*", *[c.alias(n) for n, c in fin.items()])
    missing_zip_or_price = (F.col("zip_code") == "") | (F.col("price") == 0)
    reason = (F.when(~F.col("address_ok"), F.lit(REJECT_REASONS[0]))
              .when(F.col("bad_value"), F.lit(REJECT_REASONS[1]))
              .when(missing_zip_or_price, F.lit(REJECT_REASONS[2]))
              .when(F.col("is_foreclosure"), F.lit(REJECT_REASONS[3])))
    s5 = s4.withColumn("reason", reason)
    return (s5.withColumn("kept", F.col("reason").isNull())
            .withColumn("element", F.when(F.col("reason").isNotNull(), F.to_json("e"))))


def address_parts(pages: DataFrame) -> DataFrame:
    rows = typed(element_rows(pages), ["page_id", "pos"])
    return (rows.where("address_ok")
            .select("page_id", "pos", "address_text", "house_number", "city"))


def listing_values(pages: DataFrame) -> DataFrame:
    rows = typed(element_rows(pages), ["page_id", "pos"]).withColumnRenamed("ouId", "ou_id")
    return rows.select("page_id", "pos", *VALUE_COLUMNS)


def listing_image_urls(pages: DataFrame) -> DataFrame:
    """image_urls per element whose images field is an array or missing."""
    rows = typed(element_rows(pages), ["page_id", "pos"])
    usable = ~F.col("_images_present") | F.col("_images").isNotNull()
    return rows.where(usable).select("page_id", "pos", "image_urls")


def listing_detail_fields() -> dict[str, Column]:
    """Further source fields: source id, agent, dates and down payment.

    Each is null when the field is missing, null or of another JSON type.
    Dates are ISO-8601 texts ending in ``Z``, read as UTC wall-clock time.
    """
    def integer(key: str, type_: str) -> Column:
        f = _field(key)
        return F.when(J.json_type(f).isin(*J.INTEGER_TYPES), F.try_variant_get(f, "$", type_))

    def iso_utc(key: str) -> Column:
        f = _field(key)
        raw = J.as_string(f)
        stamp = F.regexp_replace(raw, "Z$", "")
        return F.when(J.is_string(f) & raw.endswith("Z"), F.try_to_timestamp(stamp).cast("timestamp_ntz"))

    return {
        "source_id": integer("id", "bigint"),
        "agent_reg_id": integer("agentRegId", "int"),
        "agent_name": F.when(J.is_string(_field("agentDisplayName")), J.as_string(_field("agentDisplayName"))),
        "created_at": iso_utc("createdDate"),
        "last_seen_at": iso_utc("lastSeen"),
        "down_payment": integer("downPayment", "bigint"),
    }


# --------------------------------------------------------------------------
# The page walk
# --------------------------------------------------------------------------

LISTING_FIELDS = [
    "ouId", "address_text", "house_number", "house_digits", "city", "zip_code", "price", "rooms", "m2",
    "built", "m2_price", "days_on_market", "latitude", "longitude", "energy_class",
    "lot_size", "price_change_percent", "is_foreclosure", "basement_size", "open_house",
    "image_urls",
]
DETAIL_FIELDS = ["source_id", "agent_reg_id", "agent_name", "created_at", "last_seen_at",
                 "down_payment"]
WALK_COLUMNS = ["crawl_id", "crawl_zip_code", "property_type"]


PAGE_COLUMNS = ["page_id", "crawl_id", "fetched_at", "crawl_zip_code", "property_type", "page_no", "pos"]


def page_elements(pages: DataFrame, with_details: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Typed listing elements of pages whose crawl, zip, property type and
    page number are all known, before the walk rule.  The page's zipCodes
    parameter is ``crawl_zip_code``; ``zip_code`` is the listing's own.
    Elements are typed right after the explode, so the HTML never moves.
    ``fields`` names the listing fields to keep (default: all, and the JSON of
    rejected elements)."""
    exploded = (with_page_keys(pages)
                .where(F.col("zip_code").isNotNull() & F.col("property_type").isNotNull()
                       & F.col("page_no").isNotNull())
                .select("page_id", "crawl_id", "fetched_at", F.col("zip_code").alias("crawl_zip_code"),
                        "property_type", "page_no",
                        F.posexplode(page_results(F.col("html"))).alias("pos", "e"))
                .withColumn("pos", F.col("pos").cast("int")))
    out_cols = PAGE_COLUMNS + ["kept", "reason"] + (
        LISTING_FIELDS + ["element"] if fields is None else fields) + (DETAIL_FIELDS if with_details else [])
    return typed(exploded, PAGE_COLUMNS, with_details).select(*out_cols)


def dedupe_pages(elements: DataFrame, page_key: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Drop the rows of landed copies of a page and add the page's ``yields``
    (it has a kept element).  Both are windows over one hash exchange on
    the page's key, and a window partition is one page's elements."""
    page = Window.partitionBy(*page_key)
    copies = Window.partitionBy(*page_key, "pos").orderBy("fetched_at")
    return (elements.repartition(*page_key)
            .withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1)
            .drop("_copy")
            .withColumn("yields", F.max("kept").over(page)))


def walk_runs(deduped: DataFrame) -> DataFrame:
    """Per walk whose page 1 yields: ``_m``, the last page of the unbroken
    run of yielding pages 1, 2, …, m.

    Works on one row per yielding page: a run ends at page p when page p+1
    does not yield (an anti-join on (walk, page number)), and m is the
    smallest run end of a walk (an aggregate with map-side combining).  No
    step gathers a whole walk in one task.
    """
    yielding = (deduped.where(F.col("yields") & (F.col("pos") == 0) & (F.col("page_no") >= 1))
                .select(*WALK_COLUMNS, "page_no").distinct())
    successors = yielding.select(*WALK_COLUMNS, (F.col("page_no") - 1).alias("page_no"))
    ends = yielding.join(successors, WALK_COLUMNS + ["page_no"], "left_anti")
    starts = yielding.where(F.col("page_no") == 1).select(*WALK_COLUMNS)
    return (ends.join(starts, WALK_COLUMNS, "left_semi")
            .groupBy(*WALK_COLUMNS).agg(F.min("page_no").alias("_m")))


def apply_walk_rule(elements: DataFrame, page_key: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The page-walk rule on typed element rows.

    Adds the page's ``yields`` (it has a kept element), ``walked`` (pages
    1 … page_no−1 of its walk all exist and yield) and ``used`` (walked and
    yields).  A page without elements never yields, so for the rule it is
    the same as a missing page and needs no row.

    The deduplicated rows are staged once as a table: the per-walk runs are
    computed from it (and staged too, so later jobs do not recompute them),
    and the run table — one row per walk — is joined back through a
    size-checked broadcast, so the element rows shuffle only once
    (on page_id) and a long walk never lands in a single task.
    """
    deduped = stage(dedupe_pages(elements, page_key), "walk-elements")
    runs = broadcast_if_small(stage(walk_runs(deduped), "walk-runs"))
    walked = (F.col("page_no") < 1) | (F.col("page_no") <= F.coalesce(F.col("_m"), F.lit(0)) + 1)
    return (deduped.join(runs, WALK_COLUMNS, "left")
            .withColumn("walked", walked)
            .withColumn("used", walked & F.col("yields"))
            .drop("_m"))


def walked_elements(pages: DataFrame, with_details: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Typed listing elements with the walk rule applied (one row per element
    of every distinct decoding page with complete walk keys).  Only the
    ``fields`` asked for are computed and written."""
    return apply_walk_rule(page_elements(pages, with_details, fields))


def usable_pages(pages: DataFrame) -> DataFrame:
    """One row per used page.  Every used page has an element at position 0,
    so picking that row needs no further shuffle."""
    return (walked_elements(pages, fields=[]).where(F.col("used") & (F.col("pos") == 0))
            .select("page_id", "crawl_id", F.col("crawl_zip_code").alias("zip_code"),
                    "property_type", "page_no"))


def rejects_of(walked: DataFrame) -> DataFrame:
    """Every element of a walked page that is not kept, with its reason and (where
    ``walked`` has it) its JSON."""
    return (walked.where(F.col("walked") & ~F.col("kept"))
            .select("crawl_id", "page_id", "pos", "reason", *[c for c in ["element"] if c in walked.columns]))


def kept_of(walked: DataFrame, crawl_runs: DataFrame, property_kinds: DataFrame,
            extra: list[str] | None = None) -> DataFrame:
    """Kept elements of used pages in the listing shape (as far as ``walked``
    has its fields), plus source columns.

    ``property_type_id`` is the page's propertyType parameter and its name
    comes from the property-kind dimension (lower-cased); ``loaded_at_utc`` is
    the start of the page's crawl.  Both dimensions are tiny and joined
    through a size-checked broadcast, so the element rows do not move.
    """
    kinds = broadcast_if_small(property_kinds.select(
        F.col("kind_id").alias("property_type"), F.lower("name").alias("property_type_name")))
    runs = broadcast_if_small(crawl_runs.select(
        "crawl_id", F.col("started_at").alias("loaded_at_utc")))
    rows = (walked.where(F.col("used") & F.col("kept"))
            .join(kinds, "property_type", "left")
            .join(runs, "crawl_id", "left"))
    return rows.select(
        "crawl_id", "page_id", "pos", *[c for c in LISTING_FIELDS if c in walked.columns],
        F.col("property_type").alias("property_type_id"),
        "property_type_name", "loaded_at_utc", "fetched_at", "crawl_zip_code",
        *(extra or []),
    )


EXTRACTED_COLUMNS = schemas.names(schemas.EXTRACTED)
