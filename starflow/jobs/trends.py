"""Agency reports over time: monthly incident trends and reporting delays.

Both aggregate first and compare afterwards, so the comparison steps see one
small row per (agency, month) instead of the incidents themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import normalised_text
from ..plans import facts
from ..tables import read_table
from .batch import WIDE_FACT_TABLE_SQL, wide_fact_table
from .sql_parts import DATE_SQL, KEYED_SQL


def _incident_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed incidents with their agency and the first day of their incident month."""
    incidents = facts.incident_facts(read_table(spark, tables_dir, "cause_lines"))
    dates = facts.date_dimension(read_table(spark, tables_dir, "date_lines"))
    joined = incidents.join(dates, F.col("incident_ID") == F.col("date_ID"), "inner")
    return (joined.filter(F.col("law_enforcement_agency").isNotNull() & F.col("incident_date").isNotNull())
            .select(normalised_text("law_enforcement_agency").alias("agency"),
                    F.trunc("incident_date", "month").alias("month_start")))


def agency_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per agency and calendar month, with the change from the month before.

    An incident is a cause line with a valid date line of the same incident
    number.  ``previous_incidents`` is the agency's count in the preceding
    calendar month (0 when it had none), so ``change`` compares consecutive
    calendar months even across months without incidents.
    """
    counts = (_incident_months(spark, tables_dir).groupBy("agency", "month_start")
              .agg(F.count(F.lit(1)).alias("incidents")))
    previous = counts.select("agency", F.add_months("month_start", 1).alias("month_start"),
                             F.col("incidents").alias("previous_incidents"))
    trend = counts.join(previous, ["agency", "month_start"], "left")
    return trend.select(
        "agency",
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        "incidents",
        F.coalesce("previous_incidents", F.lit(0)).alias("previous_incidents"),
        (F.col("incidents") - F.coalesce("previous_incidents", F.lit(0))).alias("change"),
    )


AGENCY_MONTH_TREND_SQL = f"""
WITH c AS ({KEYED_SQL.format(table='cause_lines')}),
d AS (SELECT n, {DATE_SQL} AS incident_date FROM ({KEYED_SQL.format(table='date_lines')})),
m AS (SELECT lower(trim(c.law_enforcement_agency)) AS agency, date_trunc('month', d.incident_date) AS month_start
      FROM c JOIN d ON c.n = d.n
      WHERE c.law_enforcement_agency IS NOT NULL AND d.incident_date IS NOT NULL),
counts AS (SELECT agency, month_start, count(*) AS incidents FROM m GROUP BY agency, month_start)
SELECT a.agency, CAST(year(a.month_start) AS INTEGER) AS year, CAST(month(a.month_start) AS INTEGER) AS month,
       a.incidents, coalesce(p.incidents, 0) AS previous_incidents, a.incidents - coalesce(p.incidents, 0) AS change
FROM counts a LEFT JOIN counts p
  ON p.agency = a.agency AND p.month_start + INTERVAL 1 MONTH = a.month_start
"""


def report_delay_quantiles_by_agency(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of reporting delay per agency.

    A report's delay is the days from 00:00 UTC of its incident date (the date
    line of its incident number) to its landing time.  Reports with no incident
    number, no date line or an impossible date are left out; the agency is the
    report's own, trimmed and in lower case.  ``percentile_approx`` keeps a
    mergeable sketch per agency (rank error at most 1/``accuracy`` of the
    group's count), so a hot agency is never gathered in one task.
    """
    feed = (read_table(spark, tables_dir, "incident_feed")
            .filter(F.col("Incident_ID").isNotNull() & F.col("law_enforcement_agency").isNotNull())
            .select("Incident_ID", normalised_text("law_enforcement_agency").alias("agency"), "landed_at"))
    dates = (facts.date_dimension(read_table(spark, tables_dir, "date_lines"))
             .filter(F.col("incident_date").isNotNull()).select("date_ID", "incident_date"))
    joined = feed.join(dates, F.col("Incident_ID") == F.col("date_ID"), "inner")
    delay = ((F.unix_micros("landed_at") - F.unix_date("incident_date") * F.lit(86_400_000_000))
             / F.lit(86_400_000_000.0))
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (joined.groupBy("agency")
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
            .select("agency", "reports", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")))


RACE_GROUPS = {"white": "share_white", "black": "share_black", "hispanic/latino": "share_hispanic"}


def race_disparity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and racial group: its share of the dead against its mean share of the areas' people (percent).

    Incidents of unknown race or without area shares are left out.  One
    aggregation per state gives all groups, also those without a death.
    """
    race = F.lower(F.trim("race"))
    rows = wide_fact_table(spark, tables_dir).filter((race != "unknown") & F.expr(
        " and ".join(f"{share} is not null" for share in RACE_GROUPS.values())))
    per_state = rows.groupBy(F.upper(F.trim("state")).alias("state")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.array(*[F.struct(F.lit(group).alias("race_group"), F.count(F.when(race == group, 1)).alias("deaths"),
                           F.avg(share).alias("population_share")) for group, share in RACE_GROUPS.items()]).alias("_groups"))
    return (per_state.select("state", "incidents", F.explode("_groups").alias("_group")).select("state", "incidents", "_group.*")
            .withColumn("death_share", 100 * F.col("deaths") / F.col("incidents"))
            .select("state", "race_group", "incidents", "deaths", "death_share", "population_share",
                    F.try_divide("death_share", "population_share").alias("ratio")))


RACE_DISPARITY_BY_STATE_SQL = f"""
WITH w AS (SELECT upper(trim(state)) AS state, lower(trim(race)) AS race, share_white, share_black, share_hispanic
           FROM ({WIDE_FACT_TABLE_SQL})
           WHERE lower(trim(race)) <> 'unknown' AND share_white IS NOT NULL AND share_black IS NOT NULL
             AND share_hispanic IS NOT NULL),
g AS ({" UNION ALL ".join(
    f"SELECT state, '{group}' AS race_group, count(*) AS incidents, count(*) FILTER (WHERE race = '{group}') AS deaths, "
    f"avg({share}) AS population_share FROM w GROUP BY state" for group, share in RACE_GROUPS.items())})
SELECT state, race_group, incidents, deaths, 100.0 * deaths / incidents AS death_share, population_share,
       CASE WHEN population_share <> 0 THEN 100.0 * deaths / incidents / population_share END AS ratio FROM g
"""
