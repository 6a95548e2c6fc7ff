"""Batch jobs over the incident tables.

Each job takes ``(spark, tables_dir)``, reads the input tables it needs from
that folder and returns a lazy DataFrame.  Where the result can be stated in
plain SQL, a ``*_SQL`` constant beside the job states it over the same tables
(registered as views under their table names); the tests run that SQL in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import cast_bigint, date_from_parts, is_number_text, normalised_text
from ..operators import reports
from ..operators.constraints import check_constraints
from ..operators.keys import assign_line_keys
from ..operators.star import Dimension, enrich, first_failing
from ..plans import facts
from ..tables import AREA_COLUMNS, FIRST_INCIDENT, read_table
from .sql_parts import AREA_TYPED_SQL, DATE_SQL, KEYED_SQL, WIDE_FACT_SQL, integer_sql

def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --------------------------------------------------------------------------- #
# Projections and the fact joins
# --------------------------------------------------------------------------- #

def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person columns under the silver/gold names (gender is not carried)."""
    return facts.person_columns(_read(spark, tables_dir, "victim"))


PROJECT_RENAME_SQL = """
SELECT victim_id AS victim_ID, name AS VictimName, age AS VictimAge, race AS VictimRace FROM victim
"""


def join_person_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary one: each person with the place of the same incident number."""
    return facts.summary_one(_read(spark, tables_dir, "victim"), _read(spark, tables_dir, "location"))


JOIN_PERSON_LOCATION_SQL = """
SELECT v.victim_id AS victim_ID, v.name, v.age, v.race, l.city, l.state
FROM victim v JOIN location l ON v.victim_id = l.location_id
"""


def join_incident_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary two: each keyed incident fact with its typed area statistics."""
    return facts.summary_two(facts.incident_facts(_read(spark, tables_dir, "cause_lines")),
                             facts.population_facts(_read(spark, tables_dir, "area_lines")))


JOIN_INCIDENT_POPULATION_SQL = f"""
WITH c AS ({KEYED_SQL.format(table='cause_lines')}),
a AS (SELECT n, {AREA_TYPED_SQL} FROM ({KEYED_SQL.format(table='area_lines')}))
SELECT c.n AS incident_ID, c.law_enforcement_agency, c.cause, c.armed,
       a.share_white, a.share_black, a.share_hispanic, a.poverty_rate,
       a.unemployment_rate, a.college_degree_rate
FROM c JOIN a ON c.n = a.n
"""


def join_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete fact: summary one joined with summary two (fifteen columns)."""
    s1 = join_person_location(spark, tables_dir)
    s2 = join_incident_population(spark, tables_dir)
    return facts.complete_fact(s1, s2)


JOIN_SUMMARIES_SQL = f"""
WITH c AS ({KEYED_SQL.format(table='cause_lines')}),
a AS (SELECT n, {AREA_TYPED_SQL} FROM ({KEYED_SQL.format(table='area_lines')}))
SELECT v.victim_id AS incident_ID, v.name, v.age, v.race, l.city, l.state,
       c.law_enforcement_agency, c.cause, c.armed,
       a.share_white, a.share_black, a.share_hispanic, a.poverty_rate,
       a.unemployment_rate, a.college_degree_rate
FROM victim v JOIN location l ON v.victim_id = l.location_id
JOIN c ON c.n = v.victim_id JOIN a ON a.n = v.victim_id
"""


def wide_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen-column five-table wide fact."""
    return facts.build_wide_fact(*[_read(spark, tables_dir, t) for t in
                                   ("victim", "location", "cause_lines", "area_lines", "date_lines")])


WIDE_FACT_TABLE_SQL = WIDE_FACT_SQL


# --------------------------------------------------------------------------- #
# Feed joins and their rejects
# --------------------------------------------------------------------------- #

def join_cast_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows joined to persons through the text person key cast to an integer."""
    feed = _read(spark, tables_dir, "incident_feed").select("Incident_ID", "victim_ID")
    victim = _read(spark, tables_dir, "victim")
    person = Dimension("victim", victim, "victim_id", cast_bigint("victim_ID"),
                       {"victim_key": "victim_id", "VictimName": "name"})
    return (enrich(feed, [person])
            .select("Incident_ID", F.col("victim_ID").alias("victim_text"), "victim_key", "VictimName"))


JOIN_CAST_KEY_SQL = f"""
SELECT f.Incident_ID, f.victim_ID AS victim_text, v.victim_id AS victim_key, v.name AS VictimName
FROM incident_feed f JOIN victim v ON {integer_sql('f.victim_ID')} = v.victim_id
"""


def unmatched_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose person key finds no person, with the reason."""
    feed = _read(spark, tables_dir, "incident_feed").select("Incident_ID", "victim_ID", "landed_file")
    victim = _read(spark, tables_dir, "victim")
    person = Dimension("victim", victim, "victim_id", cast_bigint("victim_ID"))
    missing = first_failing(feed, [person], "_failed").filter(F.col("_failed").isNotNull())
    reason = (F.when(F.col("victim_ID").isNull(), "null")
              .when(cast_bigint("victim_ID").isNull(), "not_integer")
              .otherwise("no_victim"))
    return missing.select("Incident_ID", "victim_ID", "landed_file", reason.alias("reason"))


UNMATCHED_FACT_KEYS_SQL = f"""
SELECT f.Incident_ID, f.victim_ID, f.landed_file,
       CASE WHEN f.victim_ID IS NULL THEN 'null'
            WHEN {integer_sql('f.victim_ID')} IS NULL THEN 'not_integer'
            ELSE 'no_victim' END AS reason
FROM incident_feed f
WHERE NOT EXISTS (SELECT 1 FROM victim v WHERE v.victim_id = {integer_sql('f.victim_ID')})
"""


def cast_bigint_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct text person key with its 64-bit integer value, or null."""
    feed = _read(spark, tables_dir, "incident_feed").select("victim_ID").distinct()
    return feed.select("victim_ID", cast_bigint("victim_ID").alias("victim_key"))


CAST_BIGINT_SQL = f"""
SELECT victim_ID, {integer_sql('victim_ID')} AS victim_key FROM (SELECT DISTINCT victim_ID FROM incident_feed)
"""


# --------------------------------------------------------------------------- #
# Counts and orderings over the feed
# --------------------------------------------------------------------------- #

ENTITY_KEYS = ["victim_ID", "name", "age", "race"]


def count_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per (victim_ID, name, age, race); the count is named victimID."""
    feed = _read(spark, tables_dir, "incident_feed")
    return reports.count_by(feed, ENTITY_KEYS, "victim_ID", "victimID")


COUNT_BY_ENTITY_SQL = """
SELECT victim_ID, name, age, race, COUNT(victim_ID) AS victimID
FROM incident_feed GROUP BY victim_ID, name, age, race
"""


def sort_by_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-person counts, largest count first."""
    counts = count_by_entity(spark, tables_dir)
    return reports.ordered(counts, [F.desc("victimID")])


SORT_BY_AGGREGATE_SQL = COUNT_BY_ENTITY_SQL + "ORDER BY victimID DESC\n"


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null person ids per area number (null area numbers form one group)."""
    feed = _read(spark, tables_dir, "incident_feed")
    return reports.count_by(feed, ["population_facts_ID"], "victim_ID", "victim_count")


COUNT_BY_KEY_SQL = """
SELECT population_facts_ID, COUNT(victim_ID) AS victim_count
FROM incident_feed GROUP BY population_facts_ID
"""


def join_to_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row with the victim count of its area, computed over the same rows."""
    feed = _read(spark, tables_dir, "incident_feed").select(
        "Incident_ID", "population_facts_ID", "cause", "armed", "victim_ID")
    joined = reports.with_group_count(feed, "population_facts_ID", "victim_ID", "victim_count")
    return joined.select("Incident_ID", "population_facts_ID", "cause", "armed", "victim_count")


JOIN_TO_AGGREGATE_SQL = """
SELECT f.Incident_ID, f.population_facts_ID, f.cause, f.armed, pc.victim_count
FROM incident_feed f
JOIN (SELECT population_facts_ID, COUNT(victim_ID) AS victim_count
      FROM incident_feed GROUP BY population_facts_ID) pc
  ON pc.population_facts_ID = f.population_facts_ID
"""


def sort_by_hidden_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows ordered by area number (descending, nulls last), which is not returned."""
    feed = _read(spark, tables_dir, "incident_feed").select(
        "Incident_ID", "cause", "armed", "population_facts_ID")
    return reports.ordered(feed, [F.col("population_facts_ID").desc_nulls_last()],
                           ["Incident_ID", "cause", "armed"])


SORT_BY_HIDDEN_COLUMN_SQL = """
SELECT Incident_ID, cause, armed FROM incident_feed ORDER BY population_facts_ID DESC NULLS LAST
"""


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: its arrival time and how many records it held."""
    feed = _read(spark, tables_dir, "incident_feed")
    return (feed.groupBy(F.col("landed_file").alias("path"))
            .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("records")))


FILE_INVENTORY_SQL = """
SELECT landed_file AS path, min(landed_at) AS landed_at, count(*) AS records
FROM incident_feed GROUP BY landed_file
"""


def incident_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident number: reports, distinct files, first and last arrival."""
    feed = _read(spark, tables_dir, "incident_feed").filter(F.col("Incident_ID").isNotNull())
    return feed.groupBy("Incident_ID").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("landed_file").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


INCIDENT_REPORT_SUMMARY_SQL = """
SELECT Incident_ID, count(*) AS reports, count(DISTINCT landed_file) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM incident_feed WHERE Incident_ID IS NOT NULL GROUP BY Incident_ID
"""


def approx_distinct_victims_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and the number of distinct persons per agency.

    The count is exact, which is within any stated error.  Spark plans a
    distinct count as two aggregations: (agency, person) pairs are de-duplicated
    map-side and shuffled on both columns, so even an agency holding a third of
    all rows spreads over many tasks; then the pairs are counted per agency.
    """
    feed = _read(spark, tables_dir, "incident_feed")
    agency = normalised_text("law_enforcement_agency")
    return (feed.filter(F.col("law_enforcement_agency").isNotNull())
            .groupBy(agency.alias("agency"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.countDistinct(cast_bigint("victim_ID")).cast("double").alias("distinct_victims")))


APPROX_DISTINCT_VICTIMS_BY_AGENCY_SQL = f"""
SELECT lower(trim(law_enforcement_agency)) AS agency, count(*) AS reports,
       CAST(count(DISTINCT {integer_sql('victim_ID')}) AS DOUBLE) AS distinct_victims
FROM incident_feed WHERE law_enforcement_agency IS NOT NULL GROUP BY 1
"""


def top_agencies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` agency values with the most incident lines, ranked from 1."""
    lines = _read(spark, tables_dir, "cause_lines")
    counts = (lines.filter(F.col("law_enforcement_agency").isNotNull())
              .groupBy(normalised_text("law_enforcement_agency").alias("agency"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    ranked = reports.top_n(counts, n, [F.desc("incidents"), F.asc("agency")])
    return ranked.select("rank", "agency", "incidents")


TOP_AGENCIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, agency) AS INTEGER) AS rank, agency, incidents
FROM (SELECT lower(trim(law_enforcement_agency)) AS agency, count(*) AS incidents
      FROM cause_lines WHERE law_enforcement_agency IS NOT NULL GROUP BY 1)
ORDER BY incidents DESC, agency LIMIT 10
"""


def report_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per incident month, and those landing 30 days or more after the incident."""
    feed = _read(spark, tables_dir, "incident_feed").select("Incident_ID", "landed_at") \
        .filter(F.col("Incident_ID").isNotNull())
    dates = facts.date_dimension(_read(spark, tables_dir, "date_lines")) \
        .select("date_ID", "incident_date").filter(F.col("incident_date").isNotNull())
    joined = feed.join(dates, F.col("Incident_ID") == F.col("date_ID"), "inner")
    # Compared in UTC microseconds, so the session time zone plays no part.
    late = F.unix_micros("landed_at") >= (F.unix_date("incident_date") + 30) * F.lit(86_400_000_000)
    return (joined.groupBy(F.month("incident_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(late, F.lit(1))).alias("late_reports")))


REPORT_DELAY_BY_MONTH_SQL = f"""
WITH d AS (SELECT n, {DATE_SQL} AS incident_date FROM ({KEYED_SQL.format(table='date_lines')}))
SELECT CAST(month(d.incident_date) AS INTEGER) AS month, count(*) AS reports,
       count(*) FILTER (WHERE epoch_us(f.landed_at)
         >= (date_diff('day', DATE '1970-01-01', d.incident_date) + 30) * 86400000000) AS late_reports
FROM incident_feed f JOIN d ON f.Incident_ID = d.n
WHERE d.incident_date IS NOT NULL
GROUP BY 1
"""


# --------------------------------------------------------------------------- #
# Line tables: keys, typing, dates, markers
# --------------------------------------------------------------------------- #

def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cause lines numbered from 30 in load order."""
    lines = _read(spark, tables_dir, "cause_lines").select("src_file", "line_no")
    return assign_line_keys(lines, "incident_ID", FIRST_INCIDENT)


SURROGATE_KEYS_SQL = """
SELECT src_file, line_no, 29 + row_number() OVER (ORDER BY src_file, line_no) AS incident_ID
FROM cause_lines
"""


def typed_null_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area lines with the nine values typed; both markers become null."""
    area = _read(spark, tables_dir, "area_lines")
    return area.select("src_file", "line_no", *facts.typed_area_values(area))


TYPED_NULL_MARKERS_SQL = f"""
SELECT src_file, line_no,
  {AREA_TYPED_SQL}
FROM area_lines
"""


def date_from_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date line with its calendar date, null for names or dates that do not exist."""
    dates = _read(spark, tables_dir, "date_lines")
    return dates.select("src_file", "line_no",
                        date_from_parts("month", "day", "year").alias("incident_date"))


DATE_FROM_PARTS_SQL = f"""
SELECT src_file, line_no, {DATE_SQL} AS incident_date FROM date_lines
"""


def null_marker_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw area column: dash and NA markers, nulls, unparsable values and lines.

    One pass over the table: each column contributes conditional counts to a
    single aggregate, then the wide row is turned into one row per column.
    """
    area = _read(spark, tables_dir, "area_lines")
    aggs = []
    for c in AREA_COLUMNS:
        trimmed = F.trim(F.col(c))
        bad = F.col(c).isNotNull() & ~trimmed.isin("-", "NA") & ~is_number_text(c)
        aggs += [
            F.count(F.when(trimmed == "-", 1)).alias(f"{c}__dash"),
            F.count(F.when(trimmed == "NA", 1)).alias(f"{c}__na"),
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(bad, 1)).alias(f"{c}__bad"),
        ]
    wide = area.agg(F.count(F.lit(1)).alias("lines"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__dash").alias("dash_markers"),
                 F.col(f"{c}__na").alias("na_markers"), F.col(f"{c}__null").alias("nulls"),
                 F.col(f"{c}__bad").alias("bad_numbers"))
        for c in AREA_COLUMNS
    ])
    return (wide.select(F.explode(rows).alias("r"), "lines")
            .select("r.column_name", "r.dash_markers", "r.na_markers", "r.nulls",
                    "r.bad_numbers", "lines"))


NULL_MARKER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE trim({c}) = '-') AS dash_markers,
  count(*) FILTER (WHERE trim({c}) = 'NA') AS na_markers,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) NOT IN ('-', 'NA')
     AND NOT regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')) AS bad_numbers,
  count(*) AS lines
FROM area_lines""" for c in AREA_COLUMNS)


def check_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and 50-character violations in the person and place tables."""
    victim = check_constraints(_read(spark, tables_dir, "victim"), "victim", "victim_id")
    location = check_constraints(_read(spark, tables_dir, "location"), "location", "location_id")
    return victim.unionByName(location)


def _sql_constraints(table: str, key: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'null_key' AS kind, "
        f"CAST(NULL AS BIGINT) AS key_value, CAST(NULL AS INTEGER) AS value_length "
        f"FROM {table} WHERE {key} IS NULL",
        f"SELECT '{table}', '{key}', 'repeated_key', {key}, CAST(NULL AS INTEGER) "
        f"FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1",
    ]
    for c in cols:
        parts.append(f"SELECT '{table}', '{c}', 'too_long', {key}, CAST(length({c}) AS INTEGER) "
                     f"FROM {table} WHERE length({c}) > 50")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = (
    _sql_constraints("victim", "victim_id", ["name", "age", "gender", "race"])
    + "\nUNION ALL\n"
    + _sql_constraints("location", "location_id",
                       ["street_address", "city", "state", "latitude", "longitude"]))


# --------------------------------------------------------------------------- #
# Reports over the wide fact
# --------------------------------------------------------------------------- #

def _wide_fact_with_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide fact rows with the calendar month of their date line."""
    victim, location, cause, area, dates = [_read(spark, tables_dir, t) for t in
                                            ("victim", "location", "cause_lines", "area_lines", "date_lines")]
    s1 = facts.summary_one(victim, location)
    s2 = facts.summary_two(facts.incident_facts(cause), facts.population_facts(area))
    d = facts.date_dimension(dates).select(F.col("date_ID").alias("_date_id"), "incident_date")
    complete = facts.complete_fact(s1, s2)
    return complete.join(d, F.col("incident_ID") == F.col("_date_id"), "inner")


def incidents_by_month_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-fact incidents per calendar month and normalised cause."""
    rows = _wide_fact_with_date(spark, tables_dir)
    return (rows.groupBy(F.month("incident_date").alias("month"),
                         normalised_text("cause").alias("cause"))
            .agg(F.count(F.lit(1)).alias("incidents")))


INCIDENTS_BY_MONTH_CAUSE_SQL = f"""
WITH w AS ({WIDE_FACT_SQL}),
d AS (SELECT n, {DATE_SQL} AS incident_date FROM ({KEYED_SQL.format(table='date_lines')}))
SELECT CAST(month(d.incident_date) AS INTEGER) AS month, lower(trim(w.cause)) AS cause,
       count(*) AS incidents
FROM w JOIN d ON d.n = w.incident_ID GROUP BY 1, 2
"""


def area_profile_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean area poverty, unemployment and college rates per normalised cause."""
    rows = wide_fact_table(spark, tables_dir)
    return (rows.groupBy(normalised_text("cause").alias("cause"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 reports.exact_mean("poverty_rate").alias("avg_poverty_rate"),
                 reports.exact_mean("unemployment_rate").alias("avg_unemployment_rate"),
                 reports.exact_mean("college_degree_rate").alias("avg_college_degree_rate")))


AREA_PROFILE_BY_CAUSE_SQL = f"""
WITH w AS ({WIDE_FACT_SQL})
SELECT lower(trim(cause)) AS cause, count(*) AS incidents,
       CAST(sum(CAST(poverty_rate AS DECIMAL(38,10))) AS DOUBLE) / count(poverty_rate) AS avg_poverty_rate,
       CAST(sum(CAST(unemployment_rate AS DECIMAL(38,10))) AS DOUBLE) / count(unemployment_rate)
         AS avg_unemployment_rate,
       CAST(sum(CAST(college_degree_rate AS DECIMAL(38,10))) AS DOUBLE) / count(college_degree_rate)
         AS avg_college_degree_rate
FROM w GROUP BY 1
"""


def approx_poverty_quantiles_by_cause(spark: SparkSession, tables_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of area poverty rate per cause.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group's count.
    """
    rows = wide_fact_table(spark, tables_dir)
    q = F.percentile_approx("poverty_rate", [0.5, 0.9], accuracy)
    return (rows.groupBy(normalised_text("cause").alias("cause"))
            .agg(F.count(F.lit(1)).alias("incidents"), q.alias("_q"))
            .select("cause", "incidents", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# --------------------------------------------------------------------------- #
# Views and previews
# --------------------------------------------------------------------------- #

def temp_view(spark: SparkSession, tables_dir: str, view_name: str = "incident_feed_view") -> DataFrame:
    """Name the feed as a session-scoped view (replacing any earlier one) and select from it."""
    feed = _read(spark, tables_dir, "incident_feed")
    feed.createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT * FROM {view_name}")


TEMP_VIEW_SQL = "SELECT * FROM incident_feed"


def preview_limit(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Any five person rows, in no particular order."""
    return reports.preview(_read(spark, tables_dir, "victim"), n)

