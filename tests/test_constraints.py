"""Key and length rule violations, one row per violation."""

from __future__ import annotations

from starflow.operators.constraints import check_constraints


def test_each_violation_kind_is_reported(spark):
    long_text = "x" * 51
    rows = [(1, "ok", None), (2, long_text, "é" * 50), (2, "dup", "ok"), (None, "no key", "y" * 60)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    got = sorted(tuple(r) for r in check_constraints(df, "t", "id").collect())
    assert got == sorted([
        ("t", "id", "null_key", None, None),
        ("t", "id", "repeated_key", 2, None),
        ("t", "a", "too_long", 2, 51),
        ("t", "b", "too_long", None, 60),
    ])


def test_clean_table_has_no_violations(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, a string")
    assert check_constraints(df, "t").count() == 0
