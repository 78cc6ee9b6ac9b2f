"""Every query with reference SQL returns exactly the rows of that SQL
(as a multiset), on the table set with odd rows and on sf0.01."""

import importlib

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for

# (module with the queries, module with their reference SQL)
MODULES = [
    ("segments", "segments_sql"),
    ("history", "history_sql"),
    ("reports", "reports_sql"),
    ("quality", "quality_sql"),
    ("runs", "runs_sql"),
    ("runs", "replays_sql"),
    ("nightly", "nightly_sql"),
    ("campaigns", "campaigns_sql"),
]


def cases():
    out = []
    for plan, sql_name in MODULES:
        sql = importlib.import_module(f"rfmcat.plans.{sql_name}")
        for const in dir(sql):
            if const.isupper() and not const.startswith("_") and const not in ("PRELUDE", "LAST_7_DAYS"):
                out.append((plan, sql_name, const.lower()))
    return out


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(folder):
        if folder not in cons:
            cons[folder] = duck_for(data_dir(folder))
        return cons[folder]

    return get


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module, sql_module, query", cases())
def test_query_matches_reference_sql(spark, duck, folder, module, sql_module, query):
    plan = importlib.import_module(f"rfmcat.plans.{module}")
    sql = getattr(importlib.import_module(f"rfmcat.plans.{sql_module}"), query.upper())
    assert_same_rows(getattr(plan, query)(spark, data_dir(folder)), duck(folder), sql)
