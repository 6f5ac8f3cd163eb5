"""Column functions on rows built by the test, including odd ones."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from homerank.functions import numeric, text
from homerank.plans import score


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_street_and_house_number(spark):
    streets = ["Prøvegaden 25", "Vej 12B 3", "Vej 12-14", "Ingen tal", "10. Februar Vej 5",
               "Solringvænget 51 st.", "  Bakken 007  ", "Vej 99999999999"]
    names = one_col(spark, streets, text.street_name)
    numbers = one_col(spark, streets, text.house_number)
    assert names == ["Prøvegaden", "Vej", "Vej", "Ingen tal", "", "Solringvænget", "Bakken", "Vej"]
    assert numbers == [25, 123, 1214, 123, 105, 51, 7, None]


def test_comma_rule(spark):
    df = spark.createDataFrame([("Å 3, Egå", "X"), ("4, 2. tv", "Y"), ("Vej 1", "Z"), ("a,", "Q")],
                               "s string, c string")
    s, c = text.comma_split(F.col("s"), F.col("c"))
    got = [(r[0], r[1]) for r in df.select(s, c).collect()]
    assert got == [("Å 3", "Egå"), ("4", "2. tv"), ("Vej 1", "Z"), ("a", "")]


def test_transliteration_and_trim(spark):
    got = one_col(spark, ["Højbjerg", "Århus C", "ÆØÅ æøå", None], text.transliterate_danish)
    assert got == ["Hoejbjerg", "Aarhus C", "AeOeAa aeoeaa", None]
    got = one_col(spark, ["  x \t", "  y　", "z"], text.strip_space)
    assert got == ["x", "y", "z"]


def test_energy_classes(spark):
    raw = ["d", " b ", "G", "L", "-", "", None, "Z", "A2015", "h", "AB", " c "]
    got = one_col(spark, raw, score.normalize_energy_class)
    assert got == ["D", "B", "A", "A", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "A",
                   "UNKNOWN", "C"]
    pts = one_col(spark, ["A", "B", "C", "D", "E", "F", "UNKNOWN"], score.energy_points)
    assert pts == [10.0, 8.0, 6.0, 4.0, 2.0, 0.0, 3.0]


def test_coerce_whole(spark):
    got = one_col(spark, [4.9, -4.9, 4.5, None, float("nan"), float("inf"), 0.0], numeric.coerce_whole, "double")
    assert got == [4, -4, 4, 0, 0, 0, 0]


def test_rounding_half_even_on_binary_value(spark):
    got = one_col(spark, [0.625, 1.015, 0.125, 2.675, 9.995], numeric.round2_half_even, "double")
    assert got == [round(x * 100) / 100 for x in [0.625, 1.015, 0.125, 2.675, 9.995]]
    assert got[:2] == [0.62, 1.01]


def test_exact_rounding_matches_python_round(spark):
    rng = random.Random(7)
    values = [rng.uniform(0, 10) for _ in range(3000)]
    values += [k / 1000 for k in range(0, 10001, 5)]
    values += [1.005, 2.675, 0.125, 0.375, 9.995, 10.0, 0.0]
    got = one_col(spark, values, numeric.round2_exact, "double")
    assert got == [round(v, 2) for v in values]


def test_divide_or_infinity(spark):
    df = spark.createDataFrame([(100.0, 0), (100.0, 4)], "p double, m int")
    got = [r[0] for r in df.select(numeric.divide_or_infinity(F.col("p"), F.col("m"))).collect()]
    assert got[0] == math.inf and got[1] == 25.0
