"""Stored fact build: declare the base tables, key and load them, check them,
then write the wide fact as a new table.

The five base tables are written hash-bucketed (and sorted) on the incident
number with the same bucket count.  The wide-fact join then reads matching
buckets side by side: a sort-merge join with no shuffle and no sort, however
large the tables grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.constraints import check_constraints
from ..operators.keys import next_key
from ..tables import FIRST_INCIDENT
from . import facts
from .warehouse import Warehouse

# Declared columns of the five base tables.  Text stays STRING: values over 50
# characters are kept and reported, not cut or rejected.
BASE_TABLES = {
    "victim": ("victim_ID", "victim_ID BIGINT NOT NULL, name STRING, age STRING, gender STRING, race STRING"),
    "location": ("location_ID", "location_ID BIGINT NOT NULL, street_address STRING, city STRING, "
                                "state STRING, latitude STRING, longitude STRING"),
    "incident_facts": ("incident_ID", "incident_ID BIGINT NOT NULL, law_enforcement_agency STRING, "
                                      "cause STRING, armed STRING"),
    "population_facts": ("population_ID", "population_ID BIGINT NOT NULL, population_size INT, "
                                          "share_white DOUBLE, share_black DOUBLE, share_hispanic DOUBLE, "
                                          "median_personal_income INT, median_household_income INT, "
                                          "poverty_rate DOUBLE, unemployment_rate DOUBLE, "
                                          "college_degree_rate DOUBLE"),
    "date": ("date_ID", "date_ID BIGINT NOT NULL, Month STRING, Day INT, Year INT, incident_date DATE"),
}

WIDE_FACT_TABLE = "Fact_Table"
VIOLATIONS_TABLE = "base_violations"


def load_base_tables(wh: Warehouse, victim: DataFrame, location: DataFrame, cause_lines: DataFrame,
                     area_lines: DataFrame, date_lines: DataFrame, buckets: int | None = None) -> None:
    """Declare the five base tables, then overwrite them with keyed, typed rows."""
    sources = {
        "victim": victim.withColumnRenamed("victim_id", "victim_ID"),
        "location": location.withColumnRenamed("location_id", "location_ID"),
        "incident_facts": facts.incident_facts(cause_lines),
        "population_facts": facts.population_facts(area_lines),
        "date": facts.date_dimension(date_lines),
    }
    for name, (key, ddl) in BASE_TABLES.items():
        wh.declare(name, ddl, bucket_by=key, buckets=buckets)
        wh.insert(name, sources[name], overwrite=True)


def base_violations(wh: Warehouse) -> DataFrame:
    """Key and length violations of the five stored base tables."""
    parts = [check_constraints(wh.table(name), name, key) for name, (key, _) in BASE_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def wide_fact_from_base(wh: Warehouse) -> DataFrame:
    """The eighteen-column wide fact over the stored base tables."""
    s1 = facts.summary_one(wh.table("victim").withColumnRenamed("victim_ID", "victim_id"),
                           wh.table("location").withColumnRenamed("location_ID", "location_id"))
    s2 = facts.summary_two(wh.table("incident_facts"), wh.table("population_facts"))
    return facts.wide_fact(facts.complete_fact(s1, s2), wh.table("date"))


def store_wide_fact(wh: Warehouse, victim: DataFrame, location: DataFrame, cause_lines: DataFrame,
                    area_lines: DataFrame, date_lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Run the whole stored build and return the wide fact table as stored.

    Fails if the wide fact table already exists (it is created, never replaced).
    """
    load_base_tables(wh, victim, location, cause_lines, area_lines, date_lines, buckets)
    wh.overwrite(VIOLATIONS_TABLE, base_violations(wh))
    wh.create_table_as(WIDE_FACT_TABLE, wide_fact_from_base(wh))
    return wh.table(WIDE_FACT_TABLE)


def deliver_wide_fact(wh: Warehouse, cause_lines: DataFrame, area_lines: DataFrame, date_lines: DataFrame) -> int:
    """Take the next delivery of landed lines, and add the facts it completes; returns the delivery's number.

    ``victim`` and ``location`` are stored already.  The three line tables and
    the wide fact are kept by delivery.  Keys go on after each table's highest.
    An incident is new if any of its three lines is, so it lies at or above the
    lowest new key, and one below it had all its lines before.  Only rows from
    there on are read and joined.  Lines and facts become visible together.
    """
    sources = {"incident_facts": (facts.incident_facts, cause_lines, "incident_ID"),
               "population_facts": (facts.population_facts, area_lines, "population_ID"),
               "date": (facts.date_dimension, date_lines, "date_ID")}
    listed = wh.listed.read()
    number = 1 + max((int(n) for name in sources for n in listed.get(name, {}).get("parts", {})), default=0)
    added, lines, starts = {}, {}, []
    for name, (keyed, landed, key) in sources.items():
        stored = wh.table(name) if number > 1 else None
        starts.append(FIRST_INCIDENT if stored is None else next_key(stored, key, FIRST_INCIDENT))
        added[name] = lines[name] = keyed(landed, starts[-1])
        if stored is not None:
            lines[name] = stored.drop("delivery").unionByName(added[name])
    recent = lambda rows, key: rows.filter(F.col(key) >= min(starts))
    persons = facts.summary_one(recent(wh.table("victim"), "victim_id"), recent(wh.table("location"), "location_id"))
    events = facts.summary_two(recent(lines["incident_facts"], "incident_ID"),
                               recent(lines["population_facts"], "population_ID"))
    added[WIDE_FACT_TABLE] = facts.wide_fact(facts.complete_fact(persons, events), recent(lines["date"], "date_ID"))
    wh.deliver(number, added)
    return number
