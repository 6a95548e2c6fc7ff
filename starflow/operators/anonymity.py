"""Publishing rows so that nobody stands out in a small group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coarsened(rows: DataFrame, rounds: Sequence[Sequence[str]], least: int = 5) -> DataFrame:
    """``rows`` with details made null until at least ``least`` rows share the ones they keep.

    ``rounds`` lists the details kept in each round, all of them first.  A round
    groups the rows that are not yet published by its details and publishes the
    groups that are large enough; what remains after the last isn't published.
    As null stands for a detail held back, rows with a null detail aren't
    published either.

    The rounds run over one row per combination of details, not over the rows,
    so a large group costs no more than a small one.
    """
    details = list(rounds[0])
    rows = rows.dropna(subset=details)
    groups = rows.groupBy(*details).agg(F.count(F.lit(1)).alias("__rows")).withColumn("__round", F.lit(None).cast("int"))
    for number, kept in enumerate(rounds):
        left = F.col("__round").isNull()
        together = F.sum(F.when(left, F.col("__rows"))).over(Window.partitionBy(*kept))
        groups = groups.withColumn("__together", together).withColumn(
            "__round", F.when(left & (F.col("__together") >= least), number).otherwise(F.col("__round")))
    published = rows.join(groups.where("__round is not null").select(*details, "__round"), details)
    shown = {name: [number for number, kept in enumerate(rounds) if name in kept] for name in details}
    return published.select(*[F.when(F.col("__round").isin(shown[c]), F.col(c)).alias(c) if c in shown else F.col(c)
                              for c in rows.columns])
