"""Approximate queries against exact values: every approximate cut is an input
value within 1% of positions of the exact one, buyer counts are within 5%
(exact up to 100), and the approximate segmentation keeps exact metrics."""

import math
from collections import defaultdict

import pytest

from rfmcat.operators.cuts import cut_columns
from rfmcat.config import FLAT, HIERARCHY
from rfmcat.plans import segments
from tests.conftest import data_dir, duck_for

FOLDER = "odd"


def sorted_values(rows, keys, metric):
    out = defaultdict(list)
    for r in rows:
        if r[metric] is not None:
            out[tuple(r[k] for k in keys)].append(r[metric])
    return {k: sorted(v) for k, v in out.items()}


def within_bound(values, p, cut):
    n = len(values)
    exact = max(math.ceil(p * n), 1)
    positions = [i + 1 for i, v in enumerate(values) if v == cut]
    return bool(positions) and min(abs(pos - exact) for pos in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("config, query, keys", [
    (FLAT, segments.approx_category_cuts, ["category_id"]),
    (HIERARCHY, segments.approx_hierarchy_cuts, ["type_id", "category_id"]),
])
def test_approx_cuts_are_within_bound(spark, config, query, keys):
    eligible_query = segments.eligible_category_customers if config is FLAT else segments.eligible_hierarchy_customers
    eligible = [r.asDict() for r in eligible_query(spark, data_dir(FOLDER)).collect()]
    cuts = [r.asDict() for r in query(spark, data_dir(FOLDER)).collect()]
    groups = {tuple(r[k] for k in keys) for r in eligible}
    assert {tuple(c[k] for k in keys) for c in cuts} == groups
    for column in cut_columns(config):
        metric, p = column.rsplit("_p", 1)
        values = sorted_values(eligible, keys, metric)
        for c in cuts:
            key = tuple(c[k] for k in keys)
            if key not in values:
                assert c[column] is None
            else:
                assert within_bound(values[key], int(p) / 100, c[column]), (column, key)


def test_approx_buyers_within_five_percent(spark):
    con = duck_for(data_dir(FOLDER))
    from rfmcat.plans.segments_sql import PRELUDE

    exact = dict(
        ((t, c), n)
        for t, c, n in con.execute(
            PRELUDE
            + "SELECT b.type_id, b.category_id, count(DISTINCT l.customer_id) FROM window_lines l "
            "JOIN bridge b ON b.item_id = l.item_id GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.type_id, r.category_id): r.buyers for r in segments.approx_category_buyers(spark, data_dir(FOLDER)).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_segmentation_keeps_exact_metrics(spark):
    exact = {(r.category_id, r.customer_id): r for r in segments.flat_segment_codes(spark, data_dir(FOLDER)).collect()}
    approx = {(r.category_id, r.customer_id): r for r in segments.rfm_flat_approx(spark, data_dir(FOLDER)).collect()}
    assert set(exact) == set(approx)
    for key, row in approx.items():
        assert (row.recency, row.frequency, row.monetary) == (exact[key].recency, exact[key].frequency, exact[key].monetary)
