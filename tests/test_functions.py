"""Column functions: date keys, bands and segment codes, including odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rfmcat.functions import band_by_bounds, date_to_key, is_valid_key, key_to_date, segment_code


def test_date_keys(spark):
    keys = [20240229, 20230229, 20250230, 0, 2026063, 99999999, 19000101, 18991231, 20991231, 21000101, -20240101, None]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r.k: (r.ok, r.d) for r in df.select("k", is_valid_key("k").alias("ok"), key_to_date("k").alias("d")).collect()}
    assert got[20240229] == (True, dt.date(2024, 2, 29))
    assert got[19000101] == (True, dt.date(1900, 1, 1))
    assert got[20991231] == (True, dt.date(2099, 12, 31))
    for bad in (20230229, 20250230, 0, 2026063, 99999999, 18991231, 21000101, -20240101, None):
        assert got[bad] == (False, None), bad


def test_date_to_key_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 30),), (dt.date(1999, 1, 2),)], "d date")
    assert sorted(r.k for r in df.select(date_to_key("d").alias("k")).collect()) == [19990102, 20260630]


@pytest.mark.parametrize(
    "scores, code",
    [((5, 3, 3), 533), ((5, None, 3), 53), ((10, 2, 3), 1023), ((None, None, None), 0), ((1, 1, 1), 111)],
)
def test_segment_code(spark, scores, code):
    df = spark.createDataFrame([scores], "r int, f int, m int")
    assert df.select(segment_code(F.col("r"), F.col("f"), F.col("m")).alias("c")).first().c == code


def test_bands_are_inclusive_first_match_and_null_goes_last(spark):
    rows = [(v,) for v in (1, 2, 3, 4, 5, 6, None)]
    df = spark.createDataFrame(rows, "v int")
    band = band_by_bounds(F.col("v"), [2, 2, 4, 5])
    got = {r.v: r.b for r in df.select("v", band.alias("b")).collect()}
    # Equal bounds leave band 20 empty; bounds are inclusive.
    assert got == {1: 10, 2: 10, 3: 30, 4: 30, 5: 40, 6: 50, None: 50}


def test_null_bounds_give_last_band(spark):
    df = spark.createDataFrame([(3, None)], "v int, c int")
    band = band_by_bounds(F.col("v"), [F.col("c")] * 4)
    assert df.select(band.alias("b")).first().b == 50
