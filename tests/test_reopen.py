"""Stored warehouses in later sessions: opening, replacing, dropping, refreshing, and deliveries."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from starflow.plans import build, facts
from starflow.plans.warehouse import Warehouse, fresh_warehouse
from starflow.session import local_path, new_work_root, path_exists
from tests.test_streaming import WAVE_ONE, _hot_path, _land

LATER_SESSION = """
import sys
from starflow.plans.warehouse import Warehouse
from starflow.session import build_session, path_exists
spark = build_session("local[2]", conf={"spark.checkpoint.dir": sys.argv[2], "spark.sql.shuffle.partitions": "2"})
wh = Warehouse(spark, "later", sys.argv[1]).open().open()
assert sorted(wh.table_names()) == ["people", "places", "typed"], wh.table_names()
assert wh.table("people").count() == 3 and wh.comment("people") == "who"
plan = wh.table("people").join(wh.table("places"), "id")._jdf.queryExecution().executedPlan().toString()
assert "Exchange hashpartitioning" not in plan, plan
old = wh.table_location("people")
wh.overwrite("people", wh.table("people").limit(1))
wh.insert("typed", wh.table("places"), overwrite=True)
wh.drop_table("places")
wh.create_table_as("places", spark.range(5))
assert path_exists(spark, old)
spark.stop()
"""


def _forget(wh: Warehouse) -> None:
    for name in wh.table_names():
        wh.spark.sql(f"DROP TABLE {wh.qualified(name)}")


def test_a_second_process_opens_replaces_and_drops_tables(spark, tmp_path):
    wh = fresh_warehouse(spark, "reopen_test", f"{new_work_root(spark, 'reopen')}/wh")
    wh.snapshot_if_absent("people", spark.range(3), comment="who", bucket_by="id", buckets=4)
    wh.overwrite("places", spark.range(9), bucket_by="id", buckets=4)
    wh.declare("typed", "id BIGINT")
    wh.insert("typed", spark.range(2))
    spark.range(7).write.parquet(f"{wh.location}/unfinished/1")  # never listed
    subprocess.run([sys.executable, "-c", LATER_SESSION, local_path(wh.location), str(tmp_path)], check=True, timeout=300,
                   env={**os.environ, "PYTHONPATH": os.getcwd()})
    _forget(wh)
    wh.open()
    assert {name: wh.table(name).count() for name in wh.table_names()} == {"people": 1, "places": 5, "typed": 9}
    wh.drop()
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, "reopen_test", f"{wh.location}/elsewhere").open()


def test_dropping_an_earlier_sessions_namespace_keeps_its_files(spark, monkeypatch):
    wh = fresh_warehouse(spark, "reopen_test", f"{new_work_root(spark, 'reopen')}/wh")
    wh.overwrite("t", spark.range(3))
    files = wh.table_location("t")
    monkeypatch.setattr("starflow.session._RUN_TOKEN", "another-run")  # as if another process had made it
    wh.drop()
    assert path_exists(spark, files) and not wh.exists()
    assert wh.open().table_names() == []
    wh.create_table_as("t", spark.range(2))
    assert wh.table("t").count() == 2
    wh.drop()


def test_refresh_of_an_earlier_sessions_pipeline(spark, tmp_path, monkeypatch):
    hot = _hot_path(spark, tmp_path)
    _land(hot.landing_root, WAVE_ONE)
    before, home = sorted(map(tuple, hot.run().collect())), hot.home()
    monkeypatch.setattr("starflow.session._RUN_TOKEN", "another-run")
    assert sorted(map(tuple, hot.full_refresh().collect())) == before
    assert hot.home() != home and path_exists(spark, f"{home}/incident_silver")
    assert sorted(map(tuple, hot.run().collect())) == before


def test_replay_moves_records_once_and_survives_a_failure(spark, tmp_path, monkeypatch):
    hot = _hot_path(spark, tmp_path)
    wh, complete = hot.warehouse, hot.warehouse.table("victim").collect()
    schema = wh.table("victim").schema
    wh.overwrite("victim", spark.createDataFrame([r for r in complete if r.victim_id != 31], schema))
    _land(hot.landing_root, WAVE_ONE)
    hot.run()
    hot.run_rejects()
    assert (hot.silver().count(), hot.rejects().count()) == (1, 4)
    wh.overwrite("victim", spark.createDataFrame(complete, schema))
    with monkeypatch.context() as failing:
        failing.setattr(type(hot._state), "change", lambda *_: 1 / 0)  # ends after writing, before it counts
        with pytest.raises(ZeroDivisionError):
            hot.replay_rejects()
    assert (hot.silver().count(), hot.rejects().count()) == (1, 4)
    for _ in range(2):
        states = sorted((r.record.victim_ID or "", r.first_reason, r.reason or "") for r in hot.replay_rejects().collect())
        assert states == [("", "victim", "victim"), (" 31 ", "victim", ""), (" 31 ", "victim", ""),
                          ("unknown", "victim", "victim")]
        assert sorted(r.victim_ID for r in hot.silver().collect()) == [30, 31, 31]
        assert hot.rejects().count() == 2
    hot.run_rejects()
    assert (hot.run().count(), hot.rejects().count()) == (3, 2)


def test_deliveries_equal_one_build_and_leave_old_files(spark, sf001, monkeypatch):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    wh = fresh_warehouse(spark, "reopen_test", f"{new_work_root(spark, 'deliver')}/wh")
    wh.overwrite("victim", read("victim"))
    wh.overwrite("location", read("location"))
    lines = [read(name) for name in ("cause_lines", "area_lines", "date_lines")]
    files = lambda: {str(r[0]) for r in wh.table("Fact_Table").selectExpr("_metadata.file_path").distinct().collect()}
    # The tables' cuts differ, so some incidents are completed by a later delivery than their first line's.
    cuts = [(0, 40), (40, 41), (41, 10**9)]
    file = lines[0].agg({"src_file": "min"}).head()[0]
    earlier = set()
    for low, high in cuts:
        part = []
        for shift, table in enumerate(lines):
            first = (table.src_file == file) if shift == 0 else (table.src_file == table.agg({"src_file": "min"}).head()[0])
            position = table.line_no + shift
            part.append(table.where(first & (position >= low) & (position < high) | ~first & (high > 10**6)))
        with monkeypatch.context() as failing:
            failing.setattr(type(wh.listed), "change", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                build.deliver_wide_fact(wh, *part)
        build.deliver_wide_fact(wh, *part)
        assert earlier <= files()
        earlier = files()
    whole = facts.build_wide_fact(read("victim"), read("location"), *lines)
    got = wh.table("Fact_Table").drop("delivery")
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    _forget(wh)
    assert wh.open().table("Fact_Table").count() == whole.count()
    wh.drop()
