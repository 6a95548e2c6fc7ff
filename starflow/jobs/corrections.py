"""Report corrections in the landed feed.

An incident is reported one or more times: a first report, then corrections
that may change details such as age, armed or cause.  These jobs give the
corrected view (the latest report of each incident) and a summary of what the
corrections changed.

Both are aggregations keyed by incident number whose per-group state has a
fixed size (the latest row; the first and latest details), merged map-side, so
an incident reported very often never gathers its reports in one task.  The
exact count of distinct versions is planned as two aggregation steps, first
over (incident, details) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import facts
from ..tables import FEED_COLUMNS, read_table
from .sql_parts import KEYED_SQL

DETAIL_COLUMNS = ["name", "age", "armed", "cause"]
_OTHER_COLUMNS = [c for c in FEED_COLUMNS if c not in ("Incident_ID", "landed_at", "landed_file")]


def report_order() -> Column:
    """Landing order of reports: arrival time, then file, then content as a final tie-break."""
    return F.struct(F.col("landed_at"), F.col("landed_file"), *[F.col(c) for c in _OTHER_COLUMNS])


def latest_incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest report of each incident number, with how many reports it had."""
    feed = read_table(spark, tables_dir, "incident_feed").filter(F.col("Incident_ID").isNotNull())
    latest = F.max_by(F.struct(*FEED_COLUMNS), report_order())
    return (feed.groupBy("Incident_ID")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("reports"))
            .select(*[F.col(f"_latest.{c}").alias(c) for c in FEED_COLUMNS], "reports"))


LATEST_INCIDENT_REPORT_SQL = f"""
SELECT {", ".join(FEED_COLUMNS)}, reports FROM (
  SELECT *, count(*) OVER (PARTITION BY Incident_ID) AS reports,
         row_number() OVER (PARTITION BY Incident_ID
                            ORDER BY landed_at DESC NULLS LAST, landed_file DESC NULLS LAST,
                                     {", ".join(f"{c} DESC NULLS LAST" for c in _OTHER_COLUMNS)}) AS rn
  FROM incident_feed WHERE Incident_ID IS NOT NULL)
WHERE rn = 1
"""


def incident_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident number: reports, distinct versions of its details, and which
    details differ between its first and its latest report (null-safe)."""
    feed = read_table(spark, tables_dir, "incident_feed").filter(F.col("Incident_ID").isNotNull())
    details = F.struct(*DETAIL_COLUMNS)
    summary = feed.groupBy("Incident_ID").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct(details).alias("versions"),
        F.min_by(details, report_order()).alias("_first"),
        F.max_by(details, report_order()).alias("_last"),
    )
    changed = [(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))).alias(f"{c}_changed")
               for c in DETAIL_COLUMNS]
    return summary.select("Incident_ID", "reports", "versions", *changed)


INCIDENT_REVISIONS_SQL = f"""
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY Incident_ID ORDER BY
      {", ".join(f"{c} ASC NULLS FIRST" for c in ["landed_at", "landed_file"] + _OTHER_COLUMNS)}) AS first_rn,
    row_number() OVER (PARTITION BY Incident_ID ORDER BY
      {", ".join(f"{c} DESC NULLS LAST" for c in ["landed_at", "landed_file"] + _OTHER_COLUMNS)}) AS last_rn
  FROM incident_feed WHERE Incident_ID IS NOT NULL),
f AS (SELECT * FROM ranked WHERE first_rn = 1),
l AS (SELECT * FROM ranked WHERE last_rn = 1),
c AS (SELECT Incident_ID, count(*) AS reports, count(DISTINCT (name, age, armed, cause)) AS versions
      FROM incident_feed WHERE Incident_ID IS NOT NULL GROUP BY Incident_ID)
SELECT c.Incident_ID, c.reports, c.versions,
       f.name IS DISTINCT FROM l.name AS name_changed,
       f.age IS DISTINCT FROM l.age AS age_changed,
       f.armed IS DISTINCT FROM l.armed AS armed_changed,
       f.cause IS DISTINCT FROM l.cause AS cause_changed
FROM c JOIN f ON f.Incident_ID = c.Incident_ID JOIN l ON l.Incident_ID = c.Incident_ID
"""


def area_link_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency: reports, reports with an area link, and those whose area link
    points at another incident's area line (with their share of the linked ones).

    Such reports take their area statistics from a different incident; the
    share shows which agencies' reports need the link checked.  One
    aggregation with conditional counts, merged map-side.
    """
    feed = read_table(spark, tables_dir, "incident_feed").filter(F.col("law_enforcement_agency").isNotNull())
    linked = F.col("population_facts_ID").isNotNull()
    other = linked & F.col("Incident_ID").isNotNull() & (F.col("population_facts_ID") != F.col("Incident_ID"))
    counts = (feed.groupBy(F.lower(F.trim("law_enforcement_agency")).alias("agency"))
              .agg(F.count(F.lit(1)).alias("reports"),
                   F.count(F.when(linked, 1)).alias("linked"),
                   F.count(F.when(other, 1)).alias("other_area")))
    share = F.when(F.col("linked") > 0, F.col("other_area").cast("double") / F.col("linked"))
    return counts.withColumn("other_area_share", share)


AREA_LINK_MISMATCH_SQL = """
SELECT agency, reports, linked, other_area,
       CASE WHEN linked > 0 THEN CAST(other_area AS DOUBLE) / linked END AS other_area_share
FROM (SELECT lower(trim(law_enforcement_agency)) AS agency, count(*) AS reports,
             count(*) FILTER (WHERE population_facts_ID IS NOT NULL) AS linked,
             count(*) FILTER (WHERE population_facts_ID IS NOT NULL AND Incident_ID IS NOT NULL
                              AND population_facts_ID <> Incident_ID) AS other_area
      FROM incident_feed WHERE law_enforcement_agency IS NOT NULL GROUP BY 1)
"""


# Fields that both a report and the warehouse hold, by the warehouse table that holds them.
SHARED_FIELDS = {
    "victim": ["name", "age", "gender", "race"],
    "location": ["street_address", "city", "state"],
    "incident_facts": ["law_enforcement_agency", "cause", "armed"],
}


def _is_given(value: Column) -> Column:
    return ~value.isin("", "unknown")


def _field_values(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per field of each row that isn't missing: Incident_ID, field, value (trimmed, in lower case)."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.lower(F.trim(f)).alias("value")) for f in fields]))
    return (rows.select(F.col(key).alias("Incident_ID"), each.alias("_each")).select("Incident_ID", "_each.*")
            .filter(F.col("Incident_ID").isNotNull() & _is_given(F.col("value"))))


def _last_value(field: str) -> Column:
    """landed_at and value of the report that gave the field last; null if none did."""
    value = F.lower(F.trim(field))
    return F.max(F.when(_is_given(value), F.struct("landed_at", value.alias("value"))))


def _held_values(field: str) -> Column:
    """The warehouse's values of one field, from the list of an incident's held values."""
    return F.filter("_held", lambda held: held["field"] == field)["value"]


def warehouse_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that the latest reports give and the warehouse lacks or contradicts.

    A field's reported value is the one landed last, missing ones (null, empty,
    "unknown") left out; of several landed at once, the greatest.
    """
    fields = [f for table in SHARED_FIELDS.values() for f in table]
    latest = (read_table(spark, tables_dir, "incident_feed").filter(F.col("Incident_ID").isNotNull())
              .groupBy("Incident_ID").agg(*[_last_value(f).alias(f"_{f}") for f in fields]))
    sides = [(read_table(spark, tables_dir, "victim"), "victim_id", "victim"),
             (read_table(spark, tables_dir, "location"), "location_id", "location"),
             (facts.incident_facts(read_table(spark, tables_dir, "cause_lines")), "incident_ID", "incident_facts")]
    person, place, incident = [_field_values(df, key, SHARED_FIELDS[table]) for df, key, table in sides]
    held = (person.unionByName(place).unionByName(incident).groupBy("Incident_ID")
            .agg(F.collect_list(F.struct("field", "value")).alias("_held")))
    # Both sides are one row an incident until they have met, so that each is shuffled once and by incident alone.
    each = F.explode(F.array(*[F.struct(
        F.lit(f).alias("field"), F.col(f"_{f}").alias("_last"), _held_values(f).alias("_values")) for f in fields]))
    return (latest.join(held, "Incident_ID", "left")
            .select("Incident_ID", each.alias("_each")).select("Incident_ID", "_each.*")
            .filter(F.col("_last").isNotNull())
            .select("*", F.explode_outer("_values").alias("warehouse_value"))
            .filter(~F.col("warehouse_value").eqNullSafe(F.col("_last.value")))
            .select("Incident_ID", "field", "warehouse_value", F.col("_last.value").alias("reported_value"),
                    F.col("_last.landed_at").alias("reported_at")))


def _field_values_sql(source: str, key: str, fields: list[str], others: str = "") -> str:
    """The rows of ``_field_values`` in SQL."""
    return " UNION ALL ".join(
        f"SELECT {key} AS id, '{f}' AS field, lower(trim({f})) AS value{others} FROM {source} "
        f"WHERE {key} IS NOT NULL AND lower(trim({f})) NOT IN ('', 'unknown')" for f in fields)


WAREHOUSE_CORRECTIONS_SQL = f"""
WITH c AS ({KEYED_SQL.format(table='cause_lines')}),
reported AS ({_field_values_sql("incident_feed", "Incident_ID", sum(SHARED_FIELDS.values(), []), ", landed_at")}),
latest AS (SELECT * FROM reported QUALIFY row_number() OVER (
  PARTITION BY id, field ORDER BY landed_at DESC NULLS LAST, value DESC) = 1),
held AS ({_field_values_sql("victim", "victim_id", SHARED_FIELDS["victim"])}
  UNION ALL {_field_values_sql("location", "location_id", SHARED_FIELDS["location"])}
  UNION ALL {_field_values_sql("c", "n", SHARED_FIELDS["incident_facts"])})
SELECT l.id AS Incident_ID, l.field, h.value AS warehouse_value, l.value AS reported_value, l.landed_at AS reported_at
FROM latest l LEFT JOIN held h ON h.id = l.id AND h.field = l.field
WHERE h.value IS DISTINCT FROM l.value
"""
