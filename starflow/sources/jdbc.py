"""Relational sources over JDBC.

A table or a parenthesised subquery is read with ``spark.read.jdbc``.  Given a
numeric partition column with bounds, the read is split into
``num_partitions`` range queries that run in parallel; Spark's range split
covers every value once (the first and last ranges are open-ended), so no row
is lost or doubled at range edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int | None = None) -> DataFrame:
    """Read a remote table, or ``(SELECT ...) alias``, optionally in parallel ranges."""
    props = dict(properties)
    if fetch_size:
        props["fetchsize"] = str(fetch_size)
    if partition_column:
        return spark.read.jdbc(url, table_or_query, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest key, pushed to the database as one aggregate query."""
    row = read_jdbc(spark, url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds",
                    properties).head()
    return row[0], row[1]


def jdbc_view(spark: SparkSession, view_name: str, url: str, table: str,
              properties: dict[str, str]) -> DataFrame:
    """Expose a remote table to SQL as a temporary view.

    The view holds no data: every query on it reads the remote table again, so
    changes in the source show up in the next query.
    """
    df = read_jdbc(spark, url, table, properties)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)
