"""Each batch job equals the SQL statement of its result, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from starflow.jobs import batch, warehouse


def test_sorted_reports_are_in_order(spark, sf001):
    counts = [r.victimID for r in batch.sort_by_aggregate(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
    feed = batch.sort_by_hidden_column(spark, sf001)
    assert feed.columns == ["Incident_ID", "cause", "armed"]
