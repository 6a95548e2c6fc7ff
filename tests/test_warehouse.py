"""Warehouse catalog operations: snapshots, CTAS, overwrite, drops, listings."""

from __future__ import annotations

import os

import pytest

from starflow.plans.warehouse import fresh_warehouse, namespaces
from starflow.session import local_path, new_work_root, path_exists


@pytest.fixture()
def wh(spark):
    root = new_work_root(spark, "test-warehouse")
    return fresh_warehouse(spark, "test_wh", f"{root}/test_wh", comment="for tests",
                           properties={"contains_pii": "true"})


def test_database_has_comment_and_properties(wh):
    props = wh.properties()
    assert props.get("Comment") == "for tests"
    assert "contains_pii" in props.get("Properties", "")


def test_snapshot_if_absent_keeps_first_rows_and_comment(spark, wh):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    path = f"{wh.location}/snap/people"
    assert wh.snapshot_if_absent("people", first, comment="first", path=path)
    changed = spark.createDataFrame([(9, "z")], "id long, v string")
    assert not wh.snapshot_if_absent("people", changed, comment="second", path=path)
    assert sorted(r.id for r in wh.table("people").collect()) == [1, 2]
    assert wh.comment("people") == "first"
    # A new catalog entry over the same files registers them again.
    spark.sql(f"DROP TABLE {wh.qualified('people')}")
    assert not wh.snapshot_if_absent("people", changed, comment="first", path=path)
    assert sorted(r.id for r in wh.table("people").collect()) == [1, 2]


def test_each_bucket_is_one_file(spark, wh):
    rows = spark.range(0, 4000, 1, 6)
    wh.overwrite("replaced", rows, bucket_by="id", buckets=4)
    wh.snapshot_if_absent("copied", rows, bucket_by="id", buckets=4)
    for name in ("replaced", "copied"):
        assert len(wh.table(name).inputFiles()) == 4 and wh.table(name).count() == 4000


def test_unfinished_snapshot_is_not_registered(spark, wh):
    path = f"{wh.location}/snap/half"
    spark.range(3).write.parquet(path)
    os.remove(f"{local_path(path)}/_SUCCESS")
    with pytest.raises(FileExistsError):
        wh.snapshot_if_absent("half", spark.range(5), path=path)
    assert not wh.has_table("half")


def test_next_run_takes_the_namespace_over_and_leaves_files(spark, wh, monkeypatch):
    wh.overwrite("t", spark.range(3))
    earlier = wh.table("t")
    monkeypatch.setattr("starflow.session._RUN_TOKEN", "another-run")  # as if another process had made it
    with pytest.raises(RuntimeError):
        fresh_warehouse(spark, "test_wh", "/unused", comment="of another job")
    again = fresh_warehouse(spark, "test_wh", new_work_root(spark, "next-run") + "/wh", comment="for tests")
    assert again.table_names() == []
    again.create_table_as("t", spark.range(2))
    assert (again.table("t").count(), earlier.count()) == (2, 3)
    again.drop()
    assert earlier.count() == 3


def test_create_table_as_fails_second_time_and_keeps_rows(spark, wh):
    df = spark.createDataFrame([(1,), (2,)], "id long")
    wh.create_table_as("t", df)
    with pytest.raises(Exception):
        wh.create_table_as("t", df.limit(1))
    assert wh.table("t").count() == 2


def test_overwrite_replaces_and_drop_table_removes_files(spark, wh):
    wh.overwrite("t", spark.createDataFrame([(1,), (2,), (3,)], "id long"))
    wh.overwrite("t", spark.createDataFrame([(7,)], "id long"))
    wh.overwrite("t", spark.createDataFrame([(7,)], "id long"))
    assert [r.id for r in wh.table("t").collect()] == [7]
    location = wh.table_location("t")
    wh.drop_table("t")
    wh.drop_table("t")
    assert not path_exists(spark, location)
    wh.create_table_as("t", spark.createDataFrame([(1,)], "id long"))
    assert wh.table("t").count() == 1


def test_overwriting_a_snapshot_keeps_the_new_rows(spark, wh):
    wh.snapshot_if_absent("people", spark.range(3), bucket_by="id")
    wh.overwrite("people", wh.table("people").union(spark.range(9)), bucket_by="id")
    assert wh.table("people").count() == 12


def test_declared_table_takes_typed_rows_and_lists(spark, wh):
    wh.declare("typed", "id BIGINT, name STRING, n INT")
    wh.insert("typed", spark.createDataFrame([("x", 1, 5)], "name string, id long, n int"))
    assert [tuple(r) for r in wh.table("typed").collect()] == [(1, "x", 5)]
    assert [tuple(r) for r in wh.describe("typed").collect()] == [(1, "id", "bigint"), (2, "name", "string"),
                                                                  (3, "n", "int")]
    spark.range(1).createOrReplaceTempView("not_a_table")
    names = {r.table_name for r in wh.tables().collect()}
    assert "typed" in names and "not_a_table" not in names


def test_drop_database_twice_removes_files(spark, wh):
    wh.overwrite("t", spark.createDataFrame([(1,)], "id long"))
    location = wh.properties()["Location"]
    wh.drop()
    wh.drop()
    assert "test_wh" not in {r.database for r in namespaces(spark).collect()}
    assert not path_exists(spark, location)


def test_deleting_foreign_paths_is_refused(spark, tmp_path):
    from starflow.session import delete_own_path
    with pytest.raises(PermissionError):
        delete_own_path(spark, str(tmp_path))
    assert os.path.exists(tmp_path)
