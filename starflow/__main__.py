"""Run one job over a folder of input tables and store its result.

    python -m starflow list
    python -m starflow run wide_fact_table /data/incidents /data/out/wide_fact [--format parquet]

Jobs that read only the input tables are available here; the hot path over a
landing folder is driven from Python (see the README).
"""

from __future__ import annotations

import argparse
import sys

from .jobs import batch, corrections, hot_path, trends, warehouse

JOBS = {
    "project_rename": batch.project_rename,
    "join_person_location": batch.join_person_location,
    "join_incident_population": batch.join_incident_population,
    "join_summaries": batch.join_summaries,
    "wide_fact_table": batch.wide_fact_table,
    "join_cast_key": batch.join_cast_key,
    "unmatched_fact_keys": batch.unmatched_fact_keys,
    "cast_bigint": batch.cast_bigint_keys,
    "count_by_entity": batch.count_by_entity,
    "count_by_key": batch.count_by_key,
    "join_to_aggregate": batch.join_to_aggregate,
    "sort_by_aggregate": batch.sort_by_aggregate,
    "sort_by_hidden_column": batch.sort_by_hidden_column,
    "file_inventory": batch.file_inventory,
    "incident_report_summary": batch.incident_report_summary,
    "distinct_victims_by_agency": batch.approx_distinct_victims_by_agency,
    "top_agencies": batch.top_agencies,
    "report_delay_by_month": batch.report_delay_by_month,
    "surrogate_keys": batch.surrogate_keys,
    "typed_null_markers": batch.typed_null_markers,
    "date_from_parts": batch.date_from_parts_job,
    "null_marker_profile": batch.null_marker_profile,
    "check_constraints": batch.check_constraints_job,
    "incidents_by_month_cause": batch.incidents_by_month_cause,
    "area_profile_by_cause": batch.area_profile_by_cause,
    "poverty_quantiles_by_cause": batch.approx_poverty_quantiles_by_cause,
    "silver": hot_path.silver_rows,
    "silver_rejects": hot_path.rejected_rows,
    "gold_victim_counts": hot_path.gold_victim_counts,
    "gold_area_victim_counts": hot_path.gold_area_victim_counts,
    "build_wide_fact": warehouse.build_wide_fact,
    "date_dimension_load": warehouse.date_dimension_load,
    "latest_incident_report": corrections.latest_incident_report,
    "incident_revisions": corrections.incident_revisions,
    "area_link_mismatch": corrections.area_link_mismatch,
    "agency_month_trend": trends.agency_month_trend,
    "report_delay_quantiles_by_agency": trends.report_delay_quantiles_by_agency,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet files")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None, help="Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from .session import build_session
    spark = build_session(args.master, f"starflow-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    result.write.format(args.format).mode("overwrite").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
