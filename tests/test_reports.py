"""Counts with null groups, counts joined back, ordered output and top-n."""

from __future__ import annotations

from pyspark.sql import functions as F

from starflow.operators import reports


def _rows(spark):
    return spark.createDataFrame(
        [("a", "x"), ("a", None), (None, "y"), (None, None), ("b", "z"), ("b", "z")], "k string, v string")


def test_count_of_column_keeps_null_groups_with_zero(spark):
    got = {r.k: r.n for r in reports.count_by(_rows(spark), ["k"], "v", "n").collect()}
    assert got == {"a": 1, None: 1, "b": 2}
    only_null = spark.createDataFrame([("c", None)], "k string, v string")
    assert reports.count_by(only_null, ["k"], "v", "n").collect()[0].n == 0


def test_group_count_joined_back_drops_null_keys(spark):
    got = sorted(((r.k, r.v or "", r.n) for r in reports.with_group_count(_rows(spark), "k", "v", "n").collect()))
    assert [g[0] for g in got] == ["a", "a", "b", "b"]
    assert {g[0]: g[2] for g in got} == {"a": 1, "b": 2}


def test_ordered_by_hidden_column_nulls_last(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9), (4, 5), (5, 1)], "id int, area int")
    got = [r.id for r in reports.ordered(df, [F.col("area").desc_nulls_last()], ["id"]).collect()]
    assert got[0] == 3 and set(got[1:3]) == {1, 4} and got[3:] == [5, 2]


def test_top_n_ranks_with_name_tie_break(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "name string, n long")
    got = [tuple(r) for r in reports.top_n(df, 3, [F.desc("n"), F.asc("name")]).select("rank", "name").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
