"""The public release holds no personal data and no small group."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from conftest import data_root
from oracle import assert_same_rows
from starflow.jobs.release import DATABASE, PUBLIC_RELEASE_SQL, public_release
from starflow.operators.anonymity import coarsened


def test_release_matches_sql_and_has_no_small_group(spark, sf01):
    released = public_release(spark, sf01)
    assert_same_rows(released, sf01, PUBLIC_RELEASE_SQL)
    sizes = released.groupBy("state", "month", "age_band", "race").count()
    assert sizes.count() > 0 and sizes.where("count < 5").count() == 0
    assert released.columns == ["state", "month", "age_band", "race", "cause", "armed"]
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {DATABASE}").collect()}
    assert "(contains_pii,false)" in described["Properties"]


def test_release_of_odd_tables_matches_sql(spark):
    odd = next((path for path in (os.path.join(data_root(), "odd"), os.path.join(data_root(), "..", "odd"))
                if os.path.isdir(path)), None)
    if odd is None:
        pytest.skip("no odd tables next to the test data")
    assert_same_rows(public_release(spark, odd), odd, PUBLIC_RELEASE_SQL)


def test_details_are_held_back_round_by_round(spark):
    rows = ([("a", 1, "x")] * 3          # large enough at once
            + [("a", 2, "x"), ("a", 3, "x"), ("a", 4, "x")]  # only together, without the second detail
            + [("a", 1, None)] * 3       # a null detail is never published
            + [("b", 1, "y"), ("b", 2, "y")])  # too few in every round
    frame = spark.createDataFrame(rows, "place string, day int, kind string")
    found = coarsened(frame, [("place", "day", "kind"), ("place", "kind"), ("place",)], least=3)
    assert Counter(map(tuple, found.collect())) == {("a", 1, "x"): 3, ("a", None, "x"): 3}
    assert coarsened(frame.limit(0), [("place",)], least=3).count() == 0
