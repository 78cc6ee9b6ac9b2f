"""Exact and approximate discrete percentiles against a brute-force version."""

import math
import random

from decimal import Decimal

from pyspark.sql import functions as F

from rfmcat.operators import percentiles
from rfmcat.operators.percentiles import approx_percentiles, exact_percentiles
from rfmcat.operators.positions import number_rows, running_positions

PS = [Decimal("0.02"), Decimal("0.07"), Decimal("0.13"), Decimal("0.5"), Decimal("0.87"), Decimal("0.98"), Decimal("1")]


def brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    rank = max(math.ceil(p * len(xs)), 1)
    return xs[rank - 1]


def test_exact_matches_brute_force_with_ties_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        size = [1, 2, 49, 100, 537][g]
        for _ in range(size):
            v = None if rng.random() < 0.05 else Decimal(rng.randint(-5, 40)) / 4
            rows.append((g, v))
    rows.append((9, None))  # a group with no values gives no cuts
    df = spark.createDataFrame(rows, "g int, v decimal(28,4)")
    got = {(r.g, r.p): r.cut for r in exact_percentiles(df, ["g"], "v", PS, slices=3).collect()}
    for g in range(5):
        values = [v for gg, v in rows if gg == g]
        for p in PS:
            assert got.get((g, p.quantize(Decimal("0.000001")))) == brute(values, p), (g, p)
    assert not [k for k in got if k[0] == 9]


def test_position_is_exact_for_seven_hundredths(spark):
    df = spark.range(1, 101).select(F.lit(1).alias("g"), F.col("id").cast("decimal(28,4)").alias("v"))
    cut = exact_percentiles(df, ["g"], "v", [Decimal("0.07")]).first().cut
    assert cut == Decimal(7)


def test_quintile_cuts_of_one_to_hundred(spark):
    df = spark.range(1, 101).select(F.lit(1).alias("g"), F.col("id").cast("decimal(28,4)").alias("v"))
    cuts = sorted(r.cut for r in exact_percentiles(df, ["g"], "v", [Decimal(x) for x in ("0.5", "0.75", "0.87", "0.98")]).collect())
    assert cuts == [50, 75, 87, 98]


def test_large_amounts_keep_every_digit(spark):
    big = [Decimal("123456789012345.6789") + i for i in range(10)]
    df = spark.createDataFrame([(1, v) for v in big], "g int, v decimal(28,4)")
    assert exact_percentiles(df, ["g"], "v", [Decimal("0.5")]).first().cut == big[4]


def test_approx_is_within_error_bound(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 10_000) for _ in range(5000)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v int")
    xs = sorted(values)
    for r in approx_percentiles(df, ["g"], "v", [Decimal("0.13"), Decimal("0.5"), Decimal("0.98")], 10000).collect():
        exact_rank = math.ceil(float(r.p) * len(xs))
        positions = [i + 1 for i, x in enumerate(xs) if x == r.cut]
        assert positions and min(abs(pos - exact_rank) for pos in positions) <= max(1, 0.01 * len(xs))


def test_number_rows_is_consecutive_and_follows_order(spark):
    rows = [(None if i % 17 == 0 else i % 50, i) for i in range(300)]
    df = spark.createDataFrame(rows, "c int, k int")
    out = number_rows(df, [F.col("c").asc_nulls_first(), F.col("k")], slices=5).collect()
    numbered = sorted(out, key=lambda r: r.row_num)
    assert [r.row_num for r in numbered] == list(range(1, 301))
    expected = sorted(rows, key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
    assert [(r.c, r.k) for r in numbered] == expected


def test_only_values_near_a_cut_are_put_in_order(spark, monkeypatch):
    ordered = []

    def counting(rows, *args, **kwargs):
        ordered.append(rows.count())
        return running_positions(rows, *args, **kwargs)

    monkeypatch.setattr(percentiles, "running_positions", counting)
    df = spark.range(1, 50_001).select(F.lit(1).alias("g"), (F.col("id") - 20_000).cast("decimal(28,4)").alias("v"))
    cuts = {r.p: r.cut for r in exact_percentiles(df, ["g"], "v", [Decimal("0.1"), Decimal("0.4"), Decimal("0.9")]).collect()}
    assert sorted(cuts.values()) == [-15_000, 0, 25_000]
    assert ordered[0] < 2_500
