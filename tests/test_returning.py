"""Customers scored again after missing runs, checked against a brute-force walk."""

import random

from pyspark.sql import types as T

from rfmcat.plans.runs import returning_customers

RUN_KEYS = [20250131, 20250228, 20250331, 20250430, 20250531, 20250630]

SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment_code", T.IntegerType()),
    ]
)


def brute_force(rows):
    out = []
    for date_id, category, customer, code in rows:
        pos = RUN_KEYS.index(date_id)
        earlier = [RUN_KEYS.index(d) for d, c, k, _ in rows if c == category and k == customer and RUN_KEYS.index(d) < pos]
        if earlier and max(earlier) < pos - 1:
            out.append((date_id, category, customer, code, RUN_KEYS[max(earlier)], pos - max(earlier) - 1))
    return sorted(out, key=repr)


def test_returning_customers_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # A NULL customer is one group per category, like any other customer.
    for category in (1, 2):
        for customer in (None, 1, 2, 3, 4, 5):
            for key in RUN_KEYS:
                if rng.random() < 0.5:
                    rows.append((key, category, customer, rng.choice([111, 345, 555])))
    # Scored only in the first and last run: the four runs between were missed.
    rows += [(RUN_KEYS[0], 3, 9, 111), (RUN_KEYS[-1], 3, 9, 555)]
    got = returning_customers(spark.createDataFrame(rows, SCHEMA), RUN_KEYS).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows)
    assert (RUN_KEYS[-1], 3, 9, 555, RUN_KEYS[0], 4) in [tuple(r) for r in got]
