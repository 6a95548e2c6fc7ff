"""Declared-rule checks for stored tables.

Parquet tables do not enforce primary keys, ``NOT NULL`` or ``varchar(n)``
limits, so the rules are checked as a job that returns every violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "column_name", "kind", "key_value", "value_length"]


def check_constraints(df: DataFrame, table_name: str, key: str | None = None,
                      max_length: int = 50) -> DataFrame:
    """Violations of: non-null key, unique key, at most ``max_length`` characters.

    The key defaults to the first column.  One row per violation:
    ``null_key`` per row with a null key, ``repeated_key`` once per key value held
    by several rows, ``too_long`` per (row, column) longer than ``max_length``
    characters.  Nulls never break the length rule.
    """
    key = key or df.columns[0]
    others = [c for c in df.columns if c != key]
    key_type = "bigint"
    key_value = F.col(key).cast(key_type)

    # Null keys and long values come from one pass: each row yields an array
    # of its violations, which is exploded.
    null_key = F.when(F.col(key).isNull(), F.array(F.struct(
        F.lit(key).alias("column_name"), F.lit("null_key").alias("kind"),
        F.lit(None).cast("int").alias("value_length")))).otherwise(F.array())
    long_values = F.filter(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("kind"),
                 F.char_length(F.col(c)).cast("int").alias("value_length"))
        for c in others
    ]), lambda v: v["value_length"] > max_length) if others else F.array()
    per_row = (
        df.select(key_value.alias("key_value"), F.explode(F.concat(null_key, long_values)).alias("v"))
        .select(F.lit(table_name).alias("table_name"), F.col("v.column_name").alias("column_name"),
                F.col("v.kind").alias("kind"), "key_value",
                F.col("v.value_length").alias("value_length"))
    )

    # Repeated keys need the key's groups: partially aggregated, one row per key.
    repeated = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
                F.lit("repeated_key").alias("kind"), F.col(key).cast(key_type).alias("key_value"),
                F.lit(None).cast("int").alias("value_length"))
    )
    return per_row.unionByName(repeated)
