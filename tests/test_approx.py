"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import math

import duckdb

from starflow.jobs import batch, sql_parts, trends


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ["victim", "location", "cause_lines", "area_lines", "date_lines", "incident_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_victims_within_five_percent(spark, sf01):
    exact = dict(_duck(sf01, f"""
        SELECT lower(trim(law_enforcement_agency)),
               count(DISTINCT {sql_parts.integer_sql('victim_ID')})
        FROM incident_feed WHERE law_enforcement_agency IS NOT NULL GROUP BY 1"""))
    reports = dict(_duck(sf01, """SELECT lower(trim(law_enforcement_agency)), count(*) FROM incident_feed
                                  WHERE law_enforcement_agency IS NOT NULL GROUP BY 1"""))
    got = batch.approx_distinct_victims_by_agency(spark, sf01).collect()
    assert {r.agency for r in got} == set(exact)
    for r in got:
        assert r.reports == reports[r.agency]
        if exact[r.agency] == 0:
            assert r.distinct_victims == 0
        else:
            assert abs(r.distinct_victims - exact[r.agency]) <= 0.05 * exact[r.agency]


def test_poverty_quantiles_within_one_percent_rank(spark, sf01):
    values = {}
    for cause, rate in _duck(sf01, f"SELECT lower(trim(cause)), poverty_rate FROM ({sql_parts.WIDE_FACT_SQL})"):
        values.setdefault(cause, [])
        if rate is not None:
            values[cause].append(rate)
    for r in batch.approx_poverty_quantiles_by_cause(spark, sf01).collect():
        group = sorted(values[r.cause])
        if not group:
            assert r.p50 is None and r.p90 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * len(group))
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks, (r.cause, q, got)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(group))


def test_report_delay_quantiles_within_one_percent_rank(spark, sf01):
    delays = {}
    for agency, days in _duck(sf01, f"""
            WITH d AS (SELECT n, {sql_parts.DATE_SQL} AS incident_date
                       FROM ({sql_parts.KEYED_SQL.format(table='date_lines')}))
            SELECT lower(trim(f.law_enforcement_agency)),
                   (epoch_us(f.landed_at) - date_diff('day', DATE '1970-01-01', d.incident_date) * 86400000000)
                   / 86400000000.0
            FROM incident_feed f JOIN d ON f.Incident_ID = d.n
            WHERE f.law_enforcement_agency IS NOT NULL AND d.incident_date IS NOT NULL"""):
        delays.setdefault(agency, []).append(days)
    got = trends.report_delay_quantiles_by_agency(spark, sf01).collect()
    assert {r.agency for r in got} == set(delays)
    for r in got:
        group = sorted(delays[r.agency])
        assert r.reports == len(group)
        for q, value in ((0.5, r.p50_days), (0.9, r.p90_days)):
            exact_rank = math.ceil(q * len(group))
            ranks = [i + 1 for i, v in enumerate(group) if abs(v - value) < 1e-9]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(group))
