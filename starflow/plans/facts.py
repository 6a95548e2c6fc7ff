"""The batch fact build: keyed base tables and the joins of the wide fact.

The warehouse has five base tables that share one key, the incident number:

* ``victim`` and ``location`` arrive keyed;
* ``incident_facts``, ``population_facts`` and the date dimension come from
  keyless landed lines, numbered from 30 in load order (:mod:`..operators.keys`).

The fact build joins them by that number:

    victim ----+-- summary one --+
    location --+                 +-- complete fact --+-- wide fact
    incidents -+-- summary two --+                   |
    areas -----+                      dates ---------+

In Spark this is one lazy plan.  Every join is on the same key, so each base
table is shuffled once by the incident number and the chain of sort-merge
joins reuses that partitioning; no intermediate result is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import date_from_parts, integer_text, typed
from ..operators.keys import assign_line_keys
from ..tables import AREA_COLUMNS, AREA_TYPES, CAUSE_COLUMNS, FIRST_INCIDENT

RATE_COLUMNS = ["share_white", "share_black", "share_hispanic", "poverty_rate",
                "unemployment_rate", "college_degree_rate"]


def typed_area_values(area: DataFrame) -> list:
    """The nine area values typed: markers and unparsable text become null."""
    return [typed(c, AREA_TYPES[c]).alias(c) for c in AREA_COLUMNS]


def incident_facts(cause_lines: DataFrame, start: int = FIRST_INCIDENT) -> DataFrame:
    """Keyed incident facts: ``incident_ID`` plus the three texts, unchanged."""
    keyed = assign_line_keys(cause_lines.select("src_file", "line_no", *CAUSE_COLUMNS),
                             "incident_ID", start)
    return keyed.select("incident_ID", *CAUSE_COLUMNS)


def population_facts(area_lines: DataFrame, start: int = FIRST_INCIDENT) -> DataFrame:
    """Keyed, typed area facts: ``population_ID`` plus the nine typed values."""
    keyed = assign_line_keys(area_lines.select("src_file", "line_no", *AREA_COLUMNS),
                             "population_ID", start)
    return keyed.select("population_ID", *typed_area_values(keyed))


def date_dimension(date_lines: DataFrame, start: int = FIRST_INCIDENT) -> DataFrame:
    """Keyed dates: ``date_ID``, the month text, integer day and year, and the calendar date."""
    keyed = assign_line_keys(date_lines.select("src_file", "line_no", "month", "day", "year"),
                             "date_ID", start)
    return keyed.select(
        "date_ID",
        F.col("month").alias("Month"),
        integer_text("day", "int").alias("Day"),
        integer_text("year", "int").alias("Year"),
        date_from_parts("month", "day", "year").alias("incident_date"),
    )


def person_columns(victim: DataFrame) -> DataFrame:
    """The person columns renamed for the silver and gold layers."""
    return victim.select(
        F.col("victim_id").alias("victim_ID"),
        F.col("name").alias("VictimName"),
        F.col("age").alias("VictimAge"),
        F.col("race").alias("VictimRace"),
    )


def summary_one(victim: DataFrame, location: DataFrame) -> DataFrame:
    """Person with place of the same incident number (six columns)."""
    v = victim.select(F.col("victim_id").alias("victim_ID"), "name", "age", "race")
    loc = location.select(F.col("location_id").alias("_location_id"), "city", "state")
    return (v.join(loc, F.col("victim_ID") == F.col("_location_id"), "inner")
            .select("victim_ID", "name", "age", "race", "city", "state"))


def summary_two(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Incident fact with the area statistics of the same number (ten columns)."""
    a = areas.select(F.col("population_ID").alias("_population_id"), *RATE_COLUMNS)
    return (incidents.join(a, F.col("incident_ID") == F.col("_population_id"), "inner")
            .select("incident_ID", *CAUSE_COLUMNS, *RATE_COLUMNS))


def complete_fact(summary1: DataFrame, summary2: DataFrame) -> DataFrame:
    """The two summaries joined on incident number (fifteen columns)."""
    return (summary1.join(summary2, F.col("victim_ID") == F.col("incident_ID"), "inner")
            .select("incident_ID", "name", "age", "race", "city", "state",
                    *CAUSE_COLUMNS, *RATE_COLUMNS))


def wide_fact(complete: DataFrame, dates: DataFrame) -> DataFrame:
    """The complete fact with month, year and day (eighteen columns)."""
    d = dates.select(F.col("date_ID").alias("_date_id"), "Month", "Year", "Day")
    return (complete.join(d, F.col("incident_ID") == F.col("_date_id"), "inner")
            .select(*complete.columns, "Month", "Year", "Day"))


def build_wide_fact(victim: DataFrame, location: DataFrame, cause_lines: DataFrame,
                    area_lines: DataFrame, date_lines: DataFrame) -> DataFrame:
    """The five-table wide fact from the raw base tables, as one lazy plan."""
    s1 = summary_one(victim, location)
    s2 = summary_two(incident_facts(cause_lines), population_facts(area_lines))
    return wide_fact(complete_fact(s1, s2), date_dimension(date_lines))
