"""Odds ratios equal those of a dense fit over the same incidents."""

from __future__ import annotations

import numpy as np

from starflow.jobs.batch import wide_fact_table
from starflow.jobs.odds import unarmed_odds, usable_cases


def test_odds_match_a_dense_fit(spark, sf01):
    found = {r.term: r for r in unarmed_odds(spark, sf01).collect()}
    rows = []
    for r in wide_fact_table(spark, sf01).collect():
        race, armed, age = ((v or "").strip().lower() for v in (r.race, r.armed, r.age))
        if race not in ("", "unknown") and armed not in ("", "unknown", "disputed") and age.isdigit() \
                and r.poverty_rate is not None:
            rows.append((race, int(age) / 10, r.poverty_rate / 10, armed == "no"))
    races = sorted({r[0] for r in rows} - {"white"})
    x = np.array([[1, r[1], r[2], *(r[0] == race for race in races)] for r in rows], float)
    y, held, point = np.array([r[3] for r in rows], float), np.diag([0.0] + [1.0] * (len(races) + 2)), np.zeros(len(races) + 3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ point))
        bend = x.T @ (x * (chance * (1 - chance))[:, None]) + held
        point = point + np.linalg.solve(bend, x.T @ (y - chance) - held @ point)
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    assert set(found) == {"age", "poverty_rate", *(f"race: {race}" for race in races)}
    for i, term in enumerate(["age", "poverty_rate", *(f"race: {race}" for race in races)], 1):
        row = found[term]
        assert row.incidents == len(rows)
        assert np.allclose([row.odds_ratio, row.low, row.high], np.exp(point[i] + np.array([0, -1.96, 1.96]) * errors[i]), rtol=1e-6)


def test_cases_with_unknown_details_are_left_out(spark):
    rows = [(" White", "30", 10.0, "No "), ("white", "x", 10.0, "no"), ("unknown", "30", 10.0, "no"), (None, "30", 10.0, "no"),
            ("white", "30", None, "no"), ("white", "30", 10.0, "Disputed"), ("white", "30", 10.0, None)]
    cases = usable_cases(spark.createDataFrame(rows, "race string, age string, poverty_rate double, armed string"))
    assert [tuple(r) for r in cases.collect()] == [("white", 3.0, 1.0, 1.0)]
