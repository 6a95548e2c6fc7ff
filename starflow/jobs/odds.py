"""How the odds of having been unarmed go with race, age and the area's poverty, the others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import integer_text, normalised_text
from ..session import delete_own_path, new_work_root
from .batch import wide_fact_table

BASE_RACE = "white"
MOST_STEPS = 100
NUMBERS = ("age", "poverty_rate")


def usable_cases(incidents: DataFrame) -> DataFrame:
    """Race, age in tens of years, poverty rate in tens of percent, and ``unarmed`` (1 or 0) where all are known."""
    race, armed, age = normalised_text("race"), normalised_text("armed"), integer_text("age")
    return (incidents.where(~race.isin("", "unknown") & ~armed.isin("", "unknown", "disputed"))
            .select(race.alias("race"), (age / 10).alias("age"), (F.col("poverty_rate") / 10).alias("poverty_rate"),
                    (armed == "no").cast("double").alias("unarmed")).dropna())


def _sums_by_race(cases: DataFrame, base: np.ndarray, effects: dict[str, float]) -> list:
    """Per race, what the log likelihood and its derivatives need at these coefficients: one pass over the cases."""
    effect = F.element_at(F.create_map(*[F.lit(x) for pair in effects.items() for x in pair]), F.col("race"))
    log_odds = F.lit(float(base[0])) + float(base[1]) * F.col("age") + float(base[2]) * F.col("poverty_rate") + effect
    chance = 1 / (1 + F.exp(-F.col("log_odds")))
    rows = cases.withColumn("log_odds", log_odds).withColumn("chance", chance)
    miss, weight = F.col("unarmed") - F.col("chance"), F.col("chance") * (1 - F.col("chance"))
    fit = F.col("unarmed") * F.col("log_odds") - F.greatest("log_odds", F.lit(0.0)) - F.log1p(F.exp(-F.abs("log_odds")))
    parts = [F.lit(1.0), F.col("age"), F.col("poverty_rate")]
    return rows.groupBy("race").agg(
        F.sum(fit).alias("fit"), F.array(*[F.sum(miss * p) for p in parts]).alias("slope"),
        F.array(*[F.sum(weight * p * q) for p in parts for q in parts]).alias("bend")).collect()


def fit_odds(cases: DataFrame, races: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (constant, age, poverty rate, then ``races``) and their standard errors.

    They maximise the log likelihood minus half the sum of the squared
    coefficients, the constant's left out, by Newton's method.  Each step sums
    over the cases in Spark; the driver gets one row per race.
    """
    held = np.array([0.0, *[1.0] * (len(NUMBERS) + len(races))])
    place = {race: 3 + i for i, race in enumerate(races)}

    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        effects = {BASE_RACE: 0.0} | {race: float(point[i]) for race, i in place.items()}
        value, slope, bend = -float(held @ point**2) / 2, -held * point, np.diag(held)
        for row in _sums_by_race(cases, point[:3], effects):
            # A case has the constant, both numbers and its race's term, which equals the constant's.
            own = [0, 1, 2] + ([place[row.race]] if row.race in place else [])
            source = [0, 1, 2, 0][:len(own)]
            value += row.fit
            slope[own] += np.array(row.slope)[source]
            bend[np.ix_(own, own)] += np.array(row.bend).reshape(3, 3)[np.ix_(source, source)]
        return value, slope, bend

    point = np.zeros(len(held))
    value, slope, bend = at(point)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < 1e-9:
            return point, np.sqrt(np.diag(np.linalg.inv(bend)))
        found = at(point + step)
        while found[0] < value - 1e-9 * abs(value):  # too far: the maximum lies between
            step /= 2
            found = at(point + step)
        point, (value, slope, bend) = point + step, found
    raise ArithmeticError(f"no maximum found in {MOST_STEPS} steps")


def unarmed_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratio of each term with its 95% interval; no rows if all or none of the dead were unarmed."""
    root = new_work_root(spark, "odds")
    usable_cases(wide_fact_table(spark, tables_dir)).write.parquet(f"{root}/cases")
    cases = spark.read.parquet(f"{root}/cases")
    counts = cases.groupBy("race").agg(F.count(F.lit(1)).alias("n"), F.sum("unarmed").alias("unarmed")).collect()
    total, rows = sum(r.n for r in counts), []
    if 0 < sum(r.unarmed for r in counts) < total:
        races = sorted(r.race for r in counts if r.race != BASE_RACE)
        found, errors = fit_odds(cases, races)
        rows = [(term, total, *(float(np.exp(c + k * 1.96 * e)) for k in (0, -1, 1)))
                for term, c, e in zip([*NUMBERS, *(f"race: {race}" for race in races)], found[1:], errors[1:])]
    delete_own_path(spark, root)
    return spark.createDataFrame(rows, "term string, incidents long, odds_ratio double, low double, high double")
