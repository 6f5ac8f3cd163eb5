"""Typed access to fields of a JSON listing held as a VARIANT.

The source distinguishes a *missing* key (use a default) from an explicit
``null`` (reject the listing), and accepts numbers written as JSON strings.
``from_json`` into typed fields cannot tell these cases apart, so each listing
stays a VARIANT (``parse_json``).  It is cast once to a struct holding one
VARIANT per key (:func:`fields`); a missing key is then SQL NULL, an explicit
``null`` a variant null, and every helper below asks its question of that
small per-key value: is it present, is it JSON null, what JSON type is it,
what is its value.  All of it is native Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from homerank.functions.text import WHITE_SPACE_CLASS

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Variant scalar types that hold a JSON number.
NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
DIGITS = r"^[0-9]+$"
# A decimal number as text, white space around it allowed.
NUMBER_PADDED = f"^{WHITE_SPACE_CLASS}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{WHITE_SPACE_CLASS}*$"
SIGNED_DIGITS_PADDED = f"^{WHITE_SPACE_CLASS}*[+-]?[0-9]+{WHITE_SPACE_CLASS}*$"


def fields(v: Column, keys: list[str]) -> Column:
    """STRUCT with one VARIANT per key: NULL when the key is missing (or
    ``v`` is not an object), variant null when it is JSON ``null``."""
    struct_type = "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"
    return F.try_variant_get(v, "$", struct_type)


def present(f: Column) -> Column:
    return f.isNotNull()


def is_null(f: Column) -> Column:
    """True when the key is present with an explicit JSON ``null``."""
    return F.coalesce(F.is_variant_null(f), F.lit(False))


def json_type(f: Column) -> Column:
    """Type name of a scalar value (``BIGINT``, ``STRING``, ``BOOLEAN`` …)."""
    return F.schema_of_variant(f)


def is_string(f: Column) -> Column:
    return F.coalesce(json_type(f) == "STRING", F.lit(False))


def is_number(f: Column) -> Column:
    return F.coalesce(json_type(f).rlike(NUMBER_TYPE_PATTERN), F.lit(False))


def as_number_text(f: Column) -> Column:
    """Text of a value, whole numbers without decimals however they are written."""
    whole, number = F.try_variant_get(f, "$", "bigint"), F.try_variant_get(f, "$", "double")
    return F.when(is_number(f) & (whole == number), whole.cast("string")).otherwise(as_string(f))


def as_string(f: Column) -> Column:
    """Text of a value: strings unescaped, numbers and booleans as written."""
    return F.try_variant_get(f, "$", "string")


def as_double(f: Column) -> Column:
    """A JSON number or numeric string as DOUBLE; null when neither."""
    numeric = is_number(f) | (is_string(f) & as_string(f).rlike(NUMBER_PADDED))
    return F.when(numeric, F.coalesce(F.try_variant_get(f, "$", "double"),
                                      F.regexp_replace(as_string(f), WHITE_SPACE_CLASS, "").try_cast("double")))


def as_int(f: Column) -> Column:
    return F.try_variant_get(f, "$", "int")


def integer_or_digits(f: Column) -> Column:
    """A JSON integer, or a string of ASCII digits, as BIGINT; else null."""
    t = json_type(f)
    text = as_string(f)
    return (F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))
            .when((t == "STRING") & text.rlike(DIGITS), text.try_cast("bigint")))


def lenient_integer(f: Column) -> Column:
    """An integer the way the source reads keys: JSON numbers (fraction
    dropped) or strings holding an optionally signed, space-padded integer."""
    t = json_type(f)
    text = as_string(f)
    return (F.when(t.rlike(NUMBER_TYPE_PATTERN), F.try_variant_get(f, "$", "bigint"))
            .when((t == "STRING") & text.rlike(SIGNED_DIGITS_PADDED),
                  F.regexp_replace(text, r"[^0-9+-]", "").try_cast("bigint")))


def truthy(f: Column) -> Column:
    """Truth value as the source reads a flag: ``true`` and a non-empty string
    are true; missing, null and everything else, numbers included, false."""
    t = json_type(f)
    text = as_string(f)
    return F.coalesce(
        F.when(t == "BOOLEAN", text == "true")
        .when(t == "STRING", F.length(text) > 0)
        .otherwise(F.lit(False)),
        F.lit(False),
    )
