"""Agencies keep their keys over deliveries, and an incident counts for each of its agencies."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from starflow.jobs.agencies import AGENCY_DIMENSION_SQL, agency_dimension, deliver_agencies, incident_agencies
from starflow.jobs.warehouse import open_warehouse
from starflow.plans import facts
from starflow.tables import read_table


def test_agencies_match_sql(spark, sf01):
    assert_same_rows(agency_dimension(spark, sf01), sf01, AGENCY_DIMENSION_SQL)


def test_deliveries_equal_one_load(spark, sf001):
    incidents = facts.incident_facts(read_table(spark, sf001, "cause_lines"))
    wh = open_warehouse(spark, purpose="agency-deliveries")
    deliver_agencies(wh, 1, incidents.where("incident_ID < 100"))
    before = {tuple(r) for r in wh.table("agency").select("agency_ID", "agency").collect()}
    deliver_agencies(wh, 2, incidents.where("incident_ID >= 100"))
    assert before < {tuple(r) for r in wh.table("agency").select("agency_ID", "agency").collect()}
    assert_same_rows(incident_agencies(wh), sf001, AGENCY_DIMENSION_SQL)
    with pytest.raises(ValueError):
        deliver_agencies(wh, 2, incidents)


def test_names_are_cleaned_and_numbered_as_they_appear(spark):
    rows = [(30, "B ; a;; b"), (31, None), (32, " ; "), (1 << 21, "c;A"), (33, "d")]
    wh = open_warehouse(spark, purpose="agency-names")
    deliver_agencies(wh, 1, spark.createDataFrame(rows, "incident_ID long, law_enforcement_agency string"))
    assert {tuple(r) for r in incident_agencies(wh).collect()} == {
        (30, 30, "b", 2), (30, 31, "a", 2), (33, 32, "d", 1), (1 << 21, 33, "c", 2), (1 << 21, 31, "a", 2)}
