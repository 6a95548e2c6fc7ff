"""Load-order surrogate keys against a brute-force numbering."""

from __future__ import annotations

import os

from starflow.operators.keys import append_line_keys, assign_file_order_keys, assign_line_keys


def _brute(rows, start=30):
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    return {(f, n): start + i for i, (f, n, _) in enumerate(ordered)}


def _lines(spark):
    # Several files, gaps in line numbers, repeated content, a non-ASCII path.
    rows = []
    for f, count in [("b/file2.csv", 7), ("a/file1.csv", 5), ("b/file10.csv", 3), ("é/x.csv", 2)]:
        for i in range(count):
            rows.append((f, 2 + i * 3, "same text"))
    rows.append(("a/file1.csv", 1000, "far line"))
    return rows, spark.createDataFrame(rows, "src_file string, line_no int, text string")


def test_keys_follow_load_order(spark):
    rows, df = _lines(spark)
    got = {(r.src_file, r.line_no): r.k for r in assign_line_keys(df, "k", 30).collect()}
    assert got == _brute(rows)


def test_keys_do_not_depend_on_splits_or_block_size(spark):
    rows, df = _lines(spark)
    expected = _brute(rows)
    for parts in (1, 3, 7):
        for block in (1, 2, 4, 1 << 16):
            keyed = assign_line_keys(df.repartition(parts), "k", 30, block_size=block)
            assert {(r.src_file, r.line_no): r.k for r in keyed.collect()} == expected


def test_dense_and_gapped_blocks_mix(spark):
    # File a has lines 2..41 without gaps; file b has a gap; file c has one line.
    rows = [("a", n, "x") for n in range(2, 42)] + [("b", n, "y") for n in (2, 3, 4, 9, 10)] + [("c", 7, "z")]
    df = spark.createDataFrame(rows, "src_file string, line_no int, text string")
    expected = _brute(rows)
    for block in (4, 16, 1 << 16):
        keyed = assign_line_keys(df.repartition(3), "k", 30, block_size=block)
        assert {(r.src_file, r.line_no): r.k for r in keyed.collect()} == expected


def test_keys_are_dense_and_nothing_is_removed(spark):
    rows, df = _lines(spark)
    keys = sorted(r.k for r in assign_line_keys(df, "k", 30, block_size=2).collect())
    assert keys == list(range(30, 30 + len(rows)))


def test_appended_lines_continue_after_largest_key(spark):
    rows, df = _lines(spark)
    existing = assign_line_keys(df, "k", 30)
    new = spark.createDataFrame([("z/new.csv", 2, "x"), ("z/new.csv", 3, "y")],
                                "src_file string, line_no int, text string")
    keys = sorted(r.k for r in append_line_keys(existing, new, "k").collect())
    assert keys == [30 + len(rows), 31 + len(rows)]


def test_file_order_keys_follow_lines_in_files(spark, tmp_path):
    # Two small CSV files; rows must be numbered by path, then by line.
    for name, lines in [("b.csv", ["y1", "y2", "y3"]), ("a.csv", ["x1", "x2"])]:
        with open(os.path.join(tmp_path, name), "w", newline="") as out:
            out.write("value\r\n" + "".join(f"{v}\r\n" for v in lines))
    scan = spark.read.option("header", True).csv(str(tmp_path))
    got = [r.value for r in assign_file_order_keys(scan, "k", 30).orderBy("k").collect()]
    assert got == ["x1", "x2", "y1", "y2", "y3"]


def test_line_key_plan_moves_lines_only_once(spark):
    _, df = _lines(spark)
    plan = assign_line_keys(df, "k", 30)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
