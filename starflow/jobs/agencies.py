"""Agencies as a dimension of their own, with a bridge to the incidents they took part in.

An incident may name several agencies; the bridge lets it count for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import assign_line_keys, next_key
from ..plans import facts
from ..plans.warehouse import Warehouse
from ..session import new_work_root
from ..tables import read_table
from .sql_parts import KEYED_SQL
from .warehouse import open_warehouse

FIRST_AGENCY = 30
RANGE_BITS = 20  # new agencies are numbered in ranges of 2**20 incidents


def agencies_of(incidents: DataFrame) -> DataFrame:
    """incident_ID, place, agency and the incident's number of agencies, one row per incident and agency.

    ``law_enforcement_agency`` lists names between semicolons.  They are
    trimmed and in lower case; empty and repeated ones are left out.
    """
    names = F.transform(F.split("law_enforcement_agency", ";"), lambda name: F.lower(F.trim(name)))
    listed = incidents.select("incident_ID", F.array_distinct(F.filter(names, lambda name: name != "")).alias("names"))
    return listed.select("incident_ID", F.size("names").alias("agencies"), F.posexplode("names").alias("place", "agency"))


def deliver_agencies(wh: Warehouse, number: int, incidents: DataFrame) -> None:
    """Add the agencies of newly keyed ``incidents`` to the stored dimension ``agency`` and bridge ``incident_agency``.

    Stored agencies keep their keys.  New ones continue after the highest, in
    the order in which they first appear.  Both tables show the delivery at
    once; one that is already stored raises.
    """
    named = agencies_of(incidents)
    first = named.groupBy("agency").agg(F.min(F.struct("incident_ID", "place")).alias("first"))
    start = FIRST_AGENCY
    if wh.has_table("agency"):
        stored = wh.table("agency").select("agency_ID", "agency")
        first, start = first.join(stored, "agency", "left_anti"), next_key(stored, "agency_ID", FIRST_AGENCY)
    incident = F.col("first.incident_ID")
    in_range = F.shiftleft(incident.bitwiseAND((1 << RANGE_BITS) - 1), 32) + F.col("first.place")
    ordered = first.select("agency", F.shiftright(incident, RANGE_BITS).alias("range"), in_range.alias("at"))
    # Written once, as both tables need the same keys.
    path = f"{new_work_root(wh.spark, 'new-agencies')}/rows"
    assign_line_keys(ordered, "agency_ID", start, "range", "at", block_size=1 << 60).select(
        "agency_ID", "agency").write.parquet(path)
    new = wh.spark.read.parquet(path)
    known = stored.unionByName(new) if wh.has_table("agency") else new
    bridge = named.join(known, "agency").select("incident_ID", "agency_ID", "agencies")
    wh.deliver(number, {"agency": new, "incident_agency": bridge})


def incident_agencies(wh: Warehouse) -> DataFrame:
    """The stored bridge with the agencies' names."""
    return wh.table("incident_agency").join(wh.table("agency").drop("delivery"), "agency_ID").select(
        "incident_ID", "agency_ID", "agency", "agencies")


def agency_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the agencies of all incidents and return each incident's agencies."""
    wh = open_warehouse(spark, purpose="agencies")
    deliver_agencies(wh, 1, facts.incident_facts(read_table(spark, tables_dir, "cause_lines")))
    return incident_agencies(wh)


AGENCY_DIMENSION_SQL = f"""
WITH c AS ({KEYED_SQL.format(table='cause_lines')}),
parts AS (SELECT n, unnest(string_split(law_enforcement_agency, ';')) AS part,
                 unnest(range(len(string_split(law_enforcement_agency, ';')))) AS place FROM c),
named AS (SELECT n, lower(trim(part)) AS agency, min(place) AS place FROM parts WHERE trim(part) <> '' GROUP BY 1, 2),
firsts AS (SELECT agency, min(n * 1000000 + place) AS first FROM named GROUP BY agency),
keyed AS (SELECT agency, 29 + row_number() OVER (ORDER BY first) AS agency_ID FROM firsts)
SELECT n AS incident_ID, agency_ID, agency, CAST(count(*) OVER (PARTITION BY n) AS INTEGER) AS agencies
FROM named JOIN keyed USING (agency)
"""
