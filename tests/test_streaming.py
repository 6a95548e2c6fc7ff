"""The hot path on small landed files: hints, schema reuse, waves, restarts, refresh."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.plans.warehouse import fresh_warehouse
from starflow.session import list_names, new_work_root, path_exists
from starflow.streaming import pipeline
from starflow.streaming.landing import read_landing
from starflow.streaming.schema import apply_hints, infer_json_schema, resolve_schema
from starflow.streaming.sinks import append_batches, current_counts, drain, preview_stream, running_counts_to_table
from starflow.tables import FEED_COLUMNS


def _record(i, victim, location, area, file, at):
    # Made-up incident report for the test.
    return {"Incident_ID": i, "law_enforcement_agency": "Agency", "cause": "Gunshot", "armed": "No",
            "location_ID": location, "street_address": "1 Main St", "city": "Town", "state": "VA",
            "victim_ID": victim, "name": "N", "age": "30", "gender": "Male", "race": "White",
            "population_facts_ID": area, "landed_file": file, "landed_at": at}


WAVE_ONE = {
    "landing/stream/2015/01/01/a.json": [_record(30, "30", 30, 30, "", ""), _record(31, " 31 ", 31, 31, "", ""),
                                         _record(31, " 31 ", 31, 31, "", "")],
    "landing/stream/2015/01/02/b.json": [_record(32, "unknown", 32, 32, "", ""), _record(None, None, None, None, "", "")],
}
WAVE_TWO = {
    "landing/stream/2015/05/01/c.json": [_record(33, "33", 99, 33, "", ""), _record(34, "V-34", 34, 34, "", ""),
                                         _record(30, "30", 30, 31, "", "")],
}
STAMPS = {"a.json": "2015-01-01T10:00:00.123456Z", "b.json": "2015-01-02T11:00:00.000001Z",
          "c.json": "2015-05-01T00:00:00.500000Z"}


def _land(root, files):
    for name, records in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        stamp = STAMPS[os.path.basename(name)]
        with open(path, "w") as out:
            json.dump([{**r, "landed_file": name, "landed_at": stamp} for r in records], out, indent=2)


def _hot_path(spark, tmp_path):
    root = new_work_root(spark, "stream-test")
    wh = fresh_warehouse(spark, "stream_test", f"{root}/wh")
    wh.overwrite("victim", spark.createDataFrame([(i, f"P{i}", "30", "Male", "White") for i in range(30, 40)],
                                                 "victim_id long, name string, age string, gender string, race string"))
    wh.overwrite("location", spark.createDataFrame([(i, "1 Main", "Town", "VA", "1", "2") for i in range(30, 40)],
                                                   "location_id long, street_address string, city string, "
                                                   "state string, latitude string, longitude string"))
    wh.overwrite("incident_facts", spark.createDataFrame([(i, "Agency", "No", "Gunshot") for i in range(30, 40)],
                                                         "incident_ID long, law_enforcement_agency string, "
                                                         "armed string, cause string"))
    wh.overwrite("population_facts", spark.createDataFrame(
        [(i, 100, 1.0, 2.0, 3.0, 4.0, 0.1, 0.2, 1000) for i in range(30, 33)],
        "population_ID long, population_size int, share_white double, share_black double, "
        "share_hispanic double, poverty_rate double, unemployment_rate double, "
        "college_degree_rate double, median_personal_income int"))
    landing_root = str(tmp_path / "landing_root")
    os.makedirs(landing_root)
    return pipeline.HotPath(spark, wh, f"{landing_root}/landing/stream", landing_root=landing_root)


def test_hints_apply_all_ignore_case_and_add_absent(spark):
    schema = StructType.fromDDL("Incident_ID BIGINT, victim_id BIGINT, extra STRING")
    hinted = apply_hints(schema, ["incident_id INT", "VICTIM_ID STRING", "absent DOUBLE"])
    assert [(f.name, f.dataType.simpleString()) for f in hinted.fields] == [
        ("Incident_ID", "int"), ("victim_id", "string"), ("extra", "string"), ("absent", "double")]


def test_empty_landing_infers_from_hints_only(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    assert infer_json_schema(spark, str(empty)).fields == []
    location = new_work_root(spark, "schema-test")
    resolved = resolve_schema(spark, str(empty), location, "a INT")
    assert [f.name for f in resolved.fields] == ["a"]
    assert not path_exists(spark, f"{location}/_schema.json")  # files may still come


def test_two_waves_with_restart_equal_batch(spark, tmp_path):
    hot = _hot_path(spark, tmp_path)
    _land(hot.landing_root, WAVE_ONE)
    hot.run()
    _land(hot.landing_root, WAVE_TWO)
    resumed = pipeline.HotPath(spark.newSession(), hot.warehouse, hot.landing_dir, hot.landing_root)
    resumed.run()
    resumed.run()

    bronze = hot.bronze()
    assert bronze.count() == 8
    assert bronze.filter(F.col("source_file") != F.col("landed_file")).count() == 0
    assert bronze.filter(F.col("receipt_time").isNull()).count() == 0
    assert [c for c in bronze.columns][:16] == FEED_COLUMNS
    micros = {r.landed_file: r.landed_at.microsecond for r in bronze.collect()}
    assert micros["landing/stream/2015/01/01/a.json"] == 123456

    batch_silver = pipeline.enrich_records(bronze, pipeline.silver_dimensions(hot.warehouse))
    got = sorted(tuple(r) for r in hot.silver().collect())
    assert got == sorted(tuple(r) for r in batch_silver.collect())
    # matches: 30, 31 twice; 32 has a non-numeric person; 33 has no place; 34 'V-'; 30 again with area 31
    assert sorted(r.Incident_ID for r in hot.silver().collect()) == [30, 30, 31, 31]

    hot.run_rejects()
    reasons = sorted(((r.Incident_ID or 0), r.reason) for r in hot.rejects().collect())
    assert reasons == [(0, "victim"), (32, "victim"), (33, "location"), (34, "victim")]

    refreshed = hot.full_refresh()
    assert sorted(tuple(r) for r in refreshed.collect()) == got


def test_running_counts_survive_restart(spark, tmp_path):
    hot = _hot_path(spark, tmp_path)
    _land(hot.landing_root, WAVE_ONE)
    hot.run()
    hot.run_gold_counts_stream()
    _land(hot.landing_root, WAVE_TWO)
    hot.run()
    hot.run_gold_counts_stream()
    hot.run_gold_counts_stream()
    got = sorted((r.victim_ID, r.victimID) for r in hot.current_gold_counts().collect())
    expected = sorted((r.victim_ID, r.victimID) for r in hot.gold_victim_counts().collect())
    assert got == expected == [(30, 2), (31, 2)]


def test_summaries_replace_old_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starflow.streaming.sinks.COMPACT_EVERY", 2)
    source, path = str(tmp_path / "in"), new_work_root(spark, "counts")
    for batch, rows in enumerate(["aab", "bc", "a", "ccc", "b"]):
        spark.createDataFrame([(x,) for x in rows], "k string").coalesce(1).write.mode("append").parquet(source)
        counts = spark.readStream.schema("k string").parquet(source).groupBy("k").count()
        running_counts_to_table(counts, ["k"], path, f"{path}/_checkpoint").awaitTermination()
        if batch == 3:  # what the summary of the fourth batch covers is no longer read
            for old in range(3):
                spark.createDataFrame([("wrong", 9)], "k string, count long").write.mode("overwrite").parquet(
                    f"{path}/changes/batch_id={old}")
    assert {r.k: r["count"] for r in current_counts(spark, path, ["k"], ["count"]).collect()} == {"a": 3, "b": 3, "c": 4}


def test_a_repeated_batch_is_appended_once(spark, tmp_path):
    source, path = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([("a",), ("b",), ("b",)], "k string").coalesce(1).write.parquet(source)
    twice_there = lambda batch: batch.join(batch.groupBy("k").count().filter("count > 1"), "k")
    for checkpoint in ("one", "two"):  # the second one knows of no batch, as after a failure
        stream = spark.readStream.schema("k string").parquet(source)
        drain(append_batches(stream, twice_there, path, str(tmp_path / checkpoint)))
    rows = spark.read.option("recursiveFileLookup", True).parquet(path).collect()
    assert sorted(map(tuple, rows)) == [("b", 2), ("b", 2)]


def test_preview_stops_before_it_has_read_everything(spark, tmp_path):
    for i in range(8):
        spark.range(3).coalesce(1).write.parquet(str(tmp_path / "all" / str(i)))
        part = next((tmp_path / "all" / str(i)).glob("*.parquet"))
        if i >= 4:
            part.write_bytes(b"made unreadable for the test")
        os.utime(part, (1_000_000 + i, 1_000_000 + i))
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "all" / "*"))
    assert len(preview_stream(spark, stream, 5).collect()) == 5
    assert preview_stream(spark, stream, 0).count() == 0


def test_preview_leaves_nothing_behind(spark, tmp_path):
    hot = _hot_path(spark, tmp_path)
    _land(hot.landing_root, WAVE_ONE)
    views_before = {t.name for t in spark.catalog.listTables()}
    rows = preview_stream(spark, read_landing(spark, hot.landing_dir, hot.landing_schema()), 3).collect()
    assert len(rows) == 3
    assert {t.name for t in spark.catalog.listTables()} == views_before
    hot.run_bronze()
    assert hot.bronze().count() == 5


def test_gold_reports_order(spark, tmp_path):
    hot = _hot_path(spark, tmp_path)
    _land(hot.landing_root, {**WAVE_ONE, **WAVE_TWO})
    hot.run()
    counts = [r.victimID for r in hot.gold_victim_counts().collect()]
    assert counts == sorted(counts, reverse=True)
    areas = hot.gold_area_victim_counts().collect()
    # area 31 holds three silver rows, area 30 one; area numbers descend
    assert [r.victim_count for r in areas] == [3, 3, 3, 1]


def test_continuous_trigger_keeps_taking_new_files(spark, tmp_path):
    hot = _hot_path(spark, tmp_path)
    _land(hot.landing_root, WAVE_ONE)
    hot.landing_schema()
    continuous = pipeline.HotPath(spark, hot.warehouse, hot.landing_dir, hot.landing_root,
                                  processing_time="1 second")
    query = continuous.run_bronze()
    try:
        query.processAllAvailable()
        _land(hot.landing_root, WAVE_TWO)
        query.processAllAvailable()
    finally:
        query.stop()
    assert hot.bronze().count() == 8


def test_landing_of_empty_arrays_infers_nothing(spark, tmp_path):
    folder = tmp_path / "empty_arrays"
    folder.mkdir()
    (folder / "a.json").write_text("[]")
    assert infer_json_schema(spark, str(folder)).fields == []


def test_names_of_taken_files_are_seldom_rewritten(spark, tmp_path):
    for i in range(11):
        (tmp_path / f"{i}.json").write_text('[{"a": 1}]')
    root = new_work_root(spark, "taken-files")
    for _ in range(2):  # a restart reads the names one micro-batch after the other
        drain(append_batches(read_landing(spark, str(tmp_path), "a INT", 1), lambda batch: batch, f"{root}/rows",
                             f"{root}/checkpoint"))
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{root}/rows").count() == 11
    names = list_names(spark, f"{root}/checkpoint/sources/0")
    assert "10" in names and not [name for name in names if name.endswith(".compact")]


def test_a_year_of_months_is_listed_by_tasks(spark, tmp_path):
    for month in range(1, 13):
        (tmp_path / f"{month:02}").mkdir()
        (tmp_path / f"{month:02}" / "a.json").write_text('[{"a": 1}]')
    spark.sparkContext.setJobGroup("listing", "listing a landing")
    try:
        read_landing(spark, str(tmp_path), "a INT")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
