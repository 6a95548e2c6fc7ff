"""Report operators: counts per group, counts joined back, ordered output.

Counts use ``count(column)`` semantics: a group whose counted column is null
stays, with 0.  Aggregations are partial on the map side, so a key holding a
large share of the rows costs one small partial row per task, not one huge
group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_mean(column: str, scale: int = 10) -> Column:
    """Mean of the non-null values, null when there are none.

    Values are summed as decimals (exact for up to ``scale`` fraction digits),
    and the sum is divided once.  A floating-point sum would depend on the order
    of the rows, and so on how the input happens to be partitioned.
    """
    total = F.sum(F.col(column).cast(f"decimal(38,{scale})"))
    n = F.count(F.col(column))
    return F.when(n > 0, total.cast("double") / n)


def count_by(df: DataFrame, keys: list[str], counted: str, alias: str) -> DataFrame:
    """One row per distinct ``keys`` (nulls group together) with ``count(counted)``."""
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(alias))


def with_group_count(df: DataFrame, key: str, counted: str, alias: str) -> DataFrame:
    """Each row of ``df`` with ``count(counted)`` over the rows sharing its ``key``.

    Written as a join to a grouped copy of the same rows.  Rows with a null
    ``key`` drop out, as in an inner join.  A hot key is split across tasks by
    adaptive skew-join handling instead of landing whole in one window task.
    """
    counts = df.groupBy(key).agg(F.count(F.col(counted)).alias(alias))
    return df.join(counts, key, "inner")


def ordered(df: DataFrame, order: list[Column], output: list[str] | None = None) -> DataFrame:
    """``df`` sorted by ``order``, then narrowed to ``output`` columns.

    The sort may use columns that are not returned.  A row-position tie-break
    is appended so that range partitioning can split a run of equal sort keys
    (even exact copies) over several tasks; rows with equal keys keep no
    promised order.
    """
    tie = "_order_tie"
    sorted_df = df.withColumn(tie, F.monotonically_increasing_id()).orderBy(*order, F.col(tie))
    cols = output if output is not None else [c for c in df.columns]
    return sorted_df.select(*cols)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, in no particular order (a limit with no sort)."""
    return df.limit(n)


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank from 1.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one merge of
    at most ``n`` rows per task, so the whole input is never sorted.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
