"""Physical plans: pushed filters, pruned columns, no Python in hot paths, no needless shuffles."""

from __future__ import annotations

from starflow.jobs import batch, corrections, warehouse
from starflow.plans import build
from starflow.streaming.landing import suit_small_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(batch.incident_report_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(Incident_ID)]" in plan
    assert "ReadSchema: struct<Incident_ID:bigint,landed_file:string,landed_at:timestamp>" in plan


def test_batch_jobs_have_no_python_udfs(spark, sf001):
    for job in (batch.wide_fact_table, batch.join_cast_key, batch.unmatched_fact_keys,
                batch.typed_null_markers, batch.report_delay_by_month):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stored_wide_fact_joins_buckets_without_shuffle(spark, sf001):
    warehouse.build_wide_fact(spark, sf001)
    wh = warehouse.Warehouse(spark, warehouse.DATABASE, "")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(build.wide_fact_from_base(wh))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_silver_joins_shuffle_only_the_records(spark, sf001):
    from starflow.plans import cold_path
    from starflow.plans.warehouse import fresh_warehouse
    from starflow.session import new_work_root
    from starflow.streaming import pipeline
    from starflow.tables import read_table

    wh = fresh_warehouse(spark, "plan_test", new_work_root(spark, "plan-test") + "/wh")
    cold_path.load_dimensions_from_lines(
        wh, *[read_table(spark, sf001, t) for t in ("victim", "location", "cause_lines", "area_lines")],
        buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        silver = pipeline.enrich_records(read_table(spark, sf001, "incident_feed"),
                                         pipeline.silver_dimensions(wh))
        plan = _plan(silver)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # one shuffle of the records per dimension; the bucketed dimensions are not moved
    assert plan.count("SortMergeJoin") == 4
    assert plan.count("Exchange hashpartitioning") == 4
    assert plan.count("Bucketed: true") == 4


def test_corrections_shuffle_one_row_an_incident(spark, sf001):
    plan = _plan(corrections.warehouse_corrections(spark, sf001))
    keys = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(Incident_ID" in line]
    assert keys and not any("field" in key for key in keys)


def test_small_landed_files_share_tasks(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.json").write_text('[{"a": 1}]')
    suit_small_files(spark)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
