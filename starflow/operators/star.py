"""Star-schema joins: attach dimension rows to fact rows by key.

All joins are inner equi-joins, as in a classic star query: unmatched and null
keys drop silently (use :func:`unmatched` or :func:`first_failing` to see them).
The dimension tables of this warehouse are as large as the facts, so nothing is
broadcast blindly: the choice is left to Spark, which broadcasts a side only when
its stored or its runtime size is small.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_root

MOST_BROADCAST = 2_000_000  # combinations of keys, at about 100 bytes each


@dataclass
class Dimension:
    """One dimension of a star join.

    ``fact_key`` is the fact-side key (a column name or expression, for example
    a ``try_cast`` of a text key); ``key`` is the dimension's key column;
    ``columns`` maps output names to dimension columns.
    """

    name: str
    df: DataFrame
    key: str
    fact_key: Column | str
    columns: dict[str, str] = field(default_factory=dict)
    broadcast: bool = False

    def fact_key_column(self) -> Column:
        return F.col(self.fact_key) if isinstance(self.fact_key, str) else self.fact_key


def _dimension_side(dim: Dimension) -> tuple[DataFrame, str]:
    key_alias = f"_dim_{dim.name}_key"
    cols = [F.col(dim.key).alias(key_alias)] + [F.col(src).alias(out) for out, src in dim.columns.items()]
    side = dim.df.select(*cols)
    if dim.broadcast:
        side = F.broadcast(side)
    return side, key_alias


def enrich(fact: DataFrame, dimensions: list[Dimension]) -> DataFrame:
    """Inner-join ``fact`` with each dimension in turn (the caller's order).

    Each dimension adds its ``columns`` under their output names.  An output
    name that is already a column raises, rather than producing an ambiguous
    result.
    """
    out = fact
    for dim in dimensions:
        clash = {c.lower() for c in out.columns} & {c.lower() for c in dim.columns}
        if clash:
            raise ValueError(f"dimension {dim.name} would repeat columns {sorted(clash)}")
        side, key_alias = _dimension_side(dim)
        out = out.join(side, dim.fact_key_column() == F.col(key_alias), "inner").drop(key_alias)
    return out


def _matches(fact: DataFrame, dim: Dimension, key_alias: str) -> Column:
    """The join condition for joins that keep rows without a key.

    A null key would send all of those rows to one task.  They are placed by a
    hash of the whole row instead, which never counts as a match.
    """
    key = dim.fact_key_column()
    place = F.hash(*fact.columns).try_cast(dim.df.select(dim.key).schema[0].dataType)
    return (F.coalesce(key, place) == F.col(key_alias)) & key.isNotNull()


def unmatched(fact: DataFrame, dim: Dimension) -> DataFrame:
    """Fact rows an inner join with ``dim`` would drop (null keys included)."""
    side = dim.df.select(F.col(dim.key).alias("_k"))
    return fact.join(side, _matches(fact, dim, "_k"), "left_anti")


def first_failing(fact: DataFrame, dimensions: list[Dimension], reason_col: str = "reason") -> DataFrame:
    """Every fact row with ``reason_col``: the first dimension it finds no match in, or null.

    Dimension keys are de-duplicated on the join key first; that aggregation
    shares the join's partitioning, so it adds no shuffle of its own.
    """
    out = fact
    flags = []
    for dim in dimensions:
        flag = f"_{dim.name}_found"
        side = (dim.df.select(F.col(dim.key).alias(f"_dim_{dim.name}_key"))
                .dropDuplicates([f"_dim_{dim.name}_key"])
                .withColumn(flag, F.lit(True)))
        if dim.broadcast:
            side = F.broadcast(side)
        out = out.join(side, _matches(fact, dim, f"_dim_{dim.name}_key"), "left").drop(f"_dim_{dim.name}_key")
        flags.append((dim.name, flag))
    reason = F.lit(None).cast("string")
    for name, flag in reversed(flags):
        reason = F.when(F.col(flag).isNull(), F.lit(name)).otherwise(reason)
    return out.withColumn(reason_col, reason).drop(*[f for _, f in flags])


def failing(fact: DataFrame, dimensions: list[Dimension], reason_col: str = "reason",
            store_keys: bool = False) -> DataFrame:
    """Fact rows that find no match in some dimension, with ``reason_col``: the first such dimension.

    Rows with the same keys fail alike, so the dimensions are searched once for
    each combination of keys, and whole rows are shuffled once rather than for
    every dimension.  With ``store_keys`` the failing combinations are stored
    right away and counted; unless they are many, they are broadcast, and only
    keys are shuffled at all.  A stream can't be joined to itself like this; its
    rows go through :func:`first_failing`.
    """
    if fact.isStreaming:
        return first_failing(fact, dimensions, reason_col).filter(F.col(reason_col).isNotNull())
    keys = [f"_{dim.name}_fact_key" for dim in dimensions]
    keyed = fact.select("*", *[dim.fact_key_column().alias(key) for dim, key in zip(dimensions, keys)])
    by_key = [replace(dim, fact_key=key) for dim, key in zip(dimensions, keys)]
    failed = (first_failing(keyed.select(*keys).distinct(), by_key, reason_col).filter(F.col(reason_col).isNotNull())
              .select(*[F.col(key).alias(f"{key}_failed") for key in keys], reason_col))
    if store_keys:
        path = f"{new_work_root(fact.sparkSession, 'failing-keys')}/keys"
        failed.write.parquet(path)
        failed = fact.sparkSession.read.parquet(path)
        if failed.count() <= MOST_BROADCAST:
            failed = F.broadcast(failed)
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"{key}_failed")) for key in keys])
    return keyed.join(failed, same).select(*fact.columns, reason_col)
