"""File sources: CSV with markers, JSON arrays, file-order keys across splits, inventories."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from starflow.functions.cleaning import typed
from starflow.operators.keys import assign_file_order_keys
from starflow.sources.files import file_inventory, list_files, read_csv, read_json_arrays


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_crlf_csv_with_both_markers_reads_text_then_types_to_null(spark, tmp_path):
    _write(tmp_path / "p.csv", 'size,rate,income\r\n10,5.5,-\r\n0,-,NA\r\n" 7 ",NA,100\r\n')
    df = read_csv(spark, str(tmp_path / "p.csv"))
    assert [f.dataType.simpleString() for f in df.schema.fields][1:] == ["string", "string"]
    got = [tuple(r) for r in df.select(typed("rate", "double"), typed("income", "int")).collect()]
    assert got == [(5.5, None), (None, None), (None, 100)]


def test_same_records_as_csv_and_json_array(spark, tmp_path):
    rows = [("January", 5, 2015), ("february", 30, 2015), (" May ", 1, 2015)]
    _write(tmp_path / "d.csv", "month,day,year\r\n" + "".join(
        (f'"{m}"' if m != m.strip() else m) + f",{d},{y}\r\n" for m, d, y in rows))
    _write(tmp_path / "d.json", json.dumps([{"month": m, "day": d, "year": y} for m, d, y in rows], indent=2))
    from_csv = read_csv(spark, str(tmp_path / "d.csv")).select("month", F.col("day").cast("bigint"),
                                                                 F.col("year").cast("bigint"))
    from_json = read_json_arrays(spark, str(tmp_path / "d.json")).select("month", "day", "year")
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_json.collect()))


def test_json_array_element_missing_a_field_gives_null(spark, tmp_path):
    _write(tmp_path / "a.json", json.dumps([{"month": "June", "day": 1}, {"month": "May", "day": 2, "year": 2015}]))
    got = sorted((r.month, r.year) for r in read_json_arrays(spark, str(tmp_path / "a.json")).collect())
    assert got == [("June", None), ("May", 2015)]


def test_file_order_keys_survive_many_splits(spark, tmp_path):
    # Repeated content on purpose: every line is its own row and key.
    lines = [f"row{i % 7}" for i in range(400)]
    _write(tmp_path / "b.csv", "value\r\n" + "".join(f"{v}\r\n" for v in lines))
    _write(tmp_path / "a.csv", "value\r\n" + "".join(f"first{i}\r\n" for i in range(50)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scan = read_csv(spark, str(tmp_path), infer_schema=False)
        assert scan.rdd.getNumPartitions() > 5
        keyed = assign_file_order_keys(scan, "k", 30).orderBy("k").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r.k for r in keyed] == list(range(30, 30 + 450))
    assert [r.value for r in keyed] == [f"first{i}" for i in range(50)] + lines


def test_inventories(spark, tmp_path):
    for name in ("x.json", "y.json"):
        _write(tmp_path / name, "[]")
    listed = list_files(spark, str(tmp_path))
    assert sorted(os.path.basename(r.path) for r in listed.collect()) == ["x.json", "y.json"]
    feed = spark.createDataFrame([("f1", 1), ("f1", 1), ("f2", 2)], "landed_file string, landed_at long")
    got = sorted(tuple(r) for r in file_inventory(feed).collect())
    assert got == [("f1", 1, 2), ("f2", 2, 1)]
