"""Hot keys and runs of exact copies: results stay whole and work is spread."""

from __future__ import annotations

from pyspark.sql import functions as F

from starflow.operators import reports
from starflow.operators.keys import assign_line_keys


def _skewed(spark):
    # One area holds a third of the rows, and those rows are exact copies.
    hot = spark.range(10_000).select(F.lit(7).cast("long").alias("area"), F.lit("same").alias("v"))
    rest = spark.range(20_000).select((F.col("id") % 500 + 100).alias("area"), F.col("id").cast("string").alias("v"))
    return hot.unionByName(rest)


def test_sort_splits_a_run_of_copies_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = reports.ordered(_skewed(spark), [F.col("area").asc()])
        sizes = out.rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 30_000
    assert max(sizes) < 10_000
    areas = [r.area for r in out.collect()]
    assert areas == sorted(areas)


def test_counts_under_a_hot_key(spark):
    df = _skewed(spark)
    counts = {r.area: r.n for r in reports.count_by(df, ["area"], "v", "n").collect()}
    assert counts[7] == 10_000 and sum(counts.values()) == 30_000
    joined = reports.with_group_count(df, "area", "v", "n")
    assert joined.count() == 30_000
    assert joined.filter(F.col("area") == 7).select("n").distinct().collect()[0].n == 10_000


def test_keys_for_one_file_holding_every_line(spark):
    lines = spark.range(50_000).select(F.lit("hot.csv").alias("src_file"),
                                       (F.col("id") + 2).cast("int").alias("line_no"))
    keyed = assign_line_keys(lines.repartition(8), "k", 30, block_size=4096)
    stats = keyed.agg(F.min("k"), F.max("k"), F.countDistinct("k"),
                      F.sum((F.col("k") - F.col("line_no") != 28).cast("int"))).collect()[0]
    assert tuple(stats) == (30, 50_029, 50_000, 0)
