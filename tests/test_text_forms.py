"""Quotes, encoded paths and padded keys come through as they were written."""

from __future__ import annotations

import json

from starflow.functions.cleaning import cast_bigint
from starflow.functions.lineage import source_path
from starflow.sources.files import read_csv
from starflow.streaming.schema import _schema_of_arrays, _schema_of_records, infer_json_schema


def test_doubled_quotes_stay_in_one_field(spark, tmp_path):
    (tmp_path / "a.csv").write_text('said,armed\n"He said ""x"", ok",No\n')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path)).collect()] == [('He said "x", ok', "No")]


def test_source_path_is_not_encoded(spark, tmp_path):
    (tmp_path / "a b+c%d.txt").write_text("x")
    assert spark.read.text(str(tmp_path)).select(source_path(str(tmp_path))).first()[0] == "a b+c%d.txt"


def test_keys_may_be_padded_with_any_white_space(spark):
    rows = spark.createDataFrame([("\t30\n",), (" 31",), ("3 2",)], "k string")
    assert [r[0] for r in rows.select(cast_bigint("k")).collect()] == [30, 31, None]


def test_schema_has_fields_of_the_last_files(spark, tmp_path):
    for i in range(1050):
        record = {"a": i} | ({"late": "x"} if i >= 1040 else {})
        (tmp_path / f"{i:05}.json").write_text(json.dumps([record]))
    assert infer_json_schema(spark, str(tmp_path)).fieldNames() == ["a", "late"]


def test_schema_of_arrays_needs_no_python_and_others_keep_all_fields(spark, tmp_path):
    (tmp_path / "a.json").write_text(' [{"a": 1, "b": null}, null, {"a": 2.5, "c": {"d": "x"}}]')
    found = _schema_of_arrays(spark, str(tmp_path), {})
    assert found == _schema_of_records(spark, str(tmp_path), {}) == infer_json_schema(spark, str(tmp_path))
    assert found.simpleString() == "struct<a:double,b:string,c:struct<d:string>>"
    for name, text in {"lines": '{"e": 1}\n{"f": 2}', "mixed": '[1, {"g": 3}]', "array-lines": '[{"h": 1}]\n[{"i": 2}]'}.items():
        (tmp_path / f"{name}.json").write_text(text)
    assert _schema_of_arrays(spark, str(tmp_path), {}) is None
    assert infer_json_schema(spark, str(tmp_path)).fieldNames() == list("abcefghi")


def test_source_path_is_cut_after_the_first_root(spark, tmp_path):
    folder = tmp_path / "in" / str(tmp_path).strip("/")
    folder.mkdir(parents=True)
    (folder / "a.txt").write_text("x")
    found = spark.read.option("recursiveFileLookup", True).text(str(tmp_path)).select(source_path(str(tmp_path)))
    assert found.first()[0] == str(folder / "a.txt")[len(str(tmp_path)) + 1:]


def test_source_path_of_a_plain_name_is_not_searched(spark, tmp_path):
    root = tmp_path / "in"
    (root / "b c").mkdir(parents=True)
    for name in ("a.txt", "b c/d+e.txt"):
        (root / name).write_text("x")
    files = spark.read.option("recursiveFileLookup", True).text(str(root))
    found = files.select(source_path(str(root)).alias("path"))
    assert sorted(r[0] for r in found.collect()) == ["a.txt", "b c/d+e.txt"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith(" in plan and f", file://{root}/)" in plan
