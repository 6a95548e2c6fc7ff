"""Star joins: inner semantics, unmatched rows and the first failing dimension."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starflow.functions.cleaning import cast_bigint
from starflow.operators.star import Dimension, enrich, failing, first_failing, unmatched


def _fact(spark):
    return spark.createDataFrame(
        [(1, " 10 "), (2, "V-10"), (3, None), (4, "11"), (5, "12"), (6, "10")],
        "id long, person string")


def _people(spark):
    # person 11 appears twice: a repeated dimension key multiplies rows
    return spark.createDataFrame([(10, "Ann"), (11, "Bo"), (11, "Bo again")], "pid long, name string")


def test_inner_join_drops_null_unmatched_and_non_numeric_keys(spark):
    dim = Dimension("person", _people(spark), "pid", cast_bigint("person"), {"name": "name"})
    got = sorted(tuple(r) for r in enrich(_fact(spark), [dim]).select("id", "name").collect())
    assert got == [(1, "Ann"), (4, "Bo"), (4, "Bo again"), (6, "Ann")]


def test_name_clash_raises(spark):
    dim = Dimension("person", _people(spark), "pid", cast_bigint("person"), {"ID": "name"})
    with pytest.raises(ValueError):
        enrich(_fact(spark), [dim])


def test_unmatched_and_first_failing(spark):
    people = Dimension("person", _people(spark), "pid", cast_bigint("person"))
    ids = spark.createDataFrame([(1,), (4,)], "iid long")
    incident = Dimension("incident", ids, "iid", F.col("id"))
    assert sorted(r.id for r in unmatched(_fact(spark), people).collect()) == [2, 3, 5]
    got = {r.id: r.reason for r in first_failing(_fact(spark), [people, incident]).collect()}
    assert got == {1: None, 2: "person", 3: "person", 4: None, 5: "person", 6: "incident"}


def test_failing_rows_are_searched_by_key_and_kept_as_often_as_they_occur(spark):
    facts = _fact(spark).union(_fact(spark))
    people = Dimension("person", _people(spark), "pid", cast_bigint("person"))
    incident = Dimension("incident", spark.createDataFrame([(1,), (4,)], "iid long"), "iid", F.col("id"))
    failed = failing(facts, [people, incident])
    assert failed.columns == ["id", "person", "reason"]
    assert sorted((r.id, r.person, r.reason) for r in failed.filter("id <> 3").collect()) == [
        (2, "V-10", "person"), (2, "V-10", "person"), (5, "12", "person"), (5, "12", "person"),
        (6, "10", "incident"), (6, "10", "incident")]
    assert [tuple(r) for r in failed.filter("id = 3").collect()] == [(3, None, "person")] * 2
    plan = failed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2 and plan.count("Join Inner") == 1
    assert plan.index("Join Inner") < plan.index("Join LeftOuter")


def test_stored_failing_keys_leave_whole_rows_where_they_are(spark):
    people = Dimension("person", _people(spark), "pid", cast_bigint("person"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        failed = failing(_fact(spark).union(_fact(spark)), [people], store_keys=True)
        assert sorted((r.id, r.reason) for r in failed.collect()) == [(i, "person") for i in (2, 2, 3, 3, 5, 5)]
        assert "Exchange hashpartitioning" not in failed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_without_key_are_spread(spark):
    facts = spark.range(8000).selectExpr("id", "if(id % 4 = 0, id, null) as key")
    dim = Dimension("even", spark.range(0, 8000, 8).withColumnRenamed("id", "k"), "k", "key")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for kept in (unmatched(facts, dim), first_failing(facts, [dim]).where("reason is not null")):
            sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 7000 and len(sizes) == 8 and max(sizes) < 1200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
