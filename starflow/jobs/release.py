"""The public release: incidents without personal data, in a database of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import date_from_parts, integer_text, normalised_text
from ..operators.anonymity import coarsened
from ..plans.warehouse import fresh_warehouse
from ..session import delete_own_path, new_work_root
from .batch import wide_fact_table
from .sql_parts import DATE_SQL, KEYED_SQL, WIDE_FACT_SQL, integer_sql

DATABASE = "incidents_public"
DATABASE_COMMENT = "Incidents for publication: no names, no places below the state, no group of fewer than five"
LEAST = 5  # incidents that share the published details
ROUNDS = (
    ("state", "month", "age_band", "race"),
    ("state", "age_band", "race"),
    ("state", "race"),
    ("state",),
)


def _known(text: Column) -> Column:
    return F.when(text != "", text).otherwise("unknown")


def age_band(age: Column | str) -> Column:
    """The ten years that hold an age given as text, such as ``30-39``; ``unknown`` if it is no whole number."""
    years = integer_text(age)
    low = years - years % 10
    return F.when(years >= 0, F.concat_ws("-", low.cast("string"), (low + 9).cast("string"))).otherwise("unknown")


def release_rows(incidents: DataFrame) -> DataFrame:
    """What a release may tell about the rows of the wide fact, before small groups are coarsened."""
    happened = date_from_parts("Month", F.col("Day").cast("string"), F.col("Year").cast("string"))
    return incidents.select(
        _known(F.upper(F.trim("state"))).alias("state"), F.coalesce(F.month(happened), F.lit(0)).alias("month"),
        age_band("age").alias("age_band"), _known(normalised_text("race")).alias("race"),
        normalised_text("cause").alias("cause"), normalised_text("armed").alias("armed"))


def public_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the wide fact's incidents for publication and return the stored table.

    State, month, age band and race are given only as far as at least five
    incidents share them.  The exact rows are kept outside the public database,
    and only until the release is stored.
    """
    exact = new_work_root(spark, "release-rows")
    release_rows(wide_fact_table(spark, tables_dir)).write.mode("overwrite").parquet(f"{exact}/rows")
    public = fresh_warehouse(spark, DATABASE, f"{new_work_root(spark, 'release')}/{DATABASE}", comment=DATABASE_COMMENT,
                             properties={"contains_pii": "false", "purpose": "publication"})
    public.overwrite("incidents", coarsened(spark.read.parquet(f"{exact}/rows"), ROUNDS, LEAST))
    delete_own_path(spark, exact)
    return public.table("incidents")


PUBLIC_RELEASE_SQL = f"""
WITH w AS ({WIDE_FACT_SQL}),
d AS (SELECT n, {DATE_SQL} AS happened FROM ({KEYED_SQL.format(table='date_lines')})),
r AS (SELECT coalesce(nullif(upper(trim(state)), ''), 'unknown') AS state, coalesce(month(happened), 0) AS month,
        CASE WHEN {integer_sql('age')} >= 0 THEN
          concat({integer_sql('age')} // 10 * 10, '-', {integer_sql('age')} // 10 * 10 + 9) ELSE 'unknown' END AS age_band,
        coalesce(nullif(lower(trim(race)), ''), 'unknown') AS race,
        lower(trim(cause)) AS cause, lower(trim(armed)) AS armed
      FROM w JOIN d ON d.n = w.incident_ID),
r1 AS (SELECT *, count(*) OVER (PARTITION BY state, month, age_band, race) AS size1 FROM r),
r2 AS (SELECT *, count(*) OVER (PARTITION BY state, age_band, race) AS size2 FROM r1 WHERE size1 < 5),
r3 AS (SELECT *, count(*) OVER (PARTITION BY state, race) AS size3 FROM r2 WHERE size2 < 5),
r4 AS (SELECT *, count(*) OVER (PARTITION BY state) AS size4 FROM r3 WHERE size3 < 5)
SELECT state, CAST(month AS INTEGER) AS month, age_band, race, cause, armed FROM r1 WHERE size1 >= 5
UNION ALL SELECT state, NULL, age_band, race, cause, armed FROM r2 WHERE size2 >= 5
UNION ALL SELECT state, NULL, NULL, race, cause, armed FROM r3 WHERE size3 >= 5
UNION ALL SELECT state, NULL, NULL, NULL, cause, armed FROM r4 WHERE size4 >= 5
"""
