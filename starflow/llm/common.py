"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.session import new_work_root

WHITE_SPACE = "[ \t-\r]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and it fixes values that depend on how rows were dealt out.
    """
    path = f"{new_work_root(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(documents: DataFrame, name: str) -> str:
    """``name``, with underscores before it if there is such a column already."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_place(documents: DataFrame, name: str = "place") -> DataFrame:
    """Rows read from files with ``name``, a unique number in the stored order: by file, then by row in the file."""
    rows = documents.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.row_index").alias("__at"))
    paths = sorted((r[0] for r in rows.select("__path").distinct().collect()), key=lambda path: (len(path), path))
    files = documents.sparkSession.createDataFrame(list(enumerate(paths)), "__file long, __path string")
    return rows.join(F.broadcast(files), "__path").select(
        *documents.columns, (F.shiftleft("__file", 40) + F.col("__at")).alias(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def numbered(rows: DataFrame, group: str, order_by: Column) -> DataFrame:
    """``rows`` with ``__index``, gapless from 0 in each ``group`` (null is one too), in the order of ``order_by``.

    Range partitions split a large group; each partition numbers its own rows
    and adds how many the partitions before it hold.
    """
    order = [F.col("__order"), F.col("__read")]
    ranged = stored(rows.withColumn("__order", order_by).withColumn("__read", F.monotonically_increasing_id())
                    .repartitionByRange(F.col(group), *order).withColumn("__part", F.spark_partition_id()), "numbered")
    before = Window.partitionBy("__group").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__at")).agg(F.count("*").alias("__n"))
              .withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))))
    inside = Window.partitionBy("__part", group).orderBy(*order)
    return (ranged.withColumn("__row", F.row_number().over(inside))
            .join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__at")))
            .withColumn("__index", F.col("__start") + F.col("__row") - 1)
            .select(*rows.columns, "__index"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph.

    ``edges`` has two columns of one orderable type; the result has ``node``
    and ``component``, one row per node that any edge names (self-loops too).

    Alternates two steps until the edges stand still: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each step is a minimum per node (combined before the shuffle) and a join,
    so no task ever holds the neighbours of a hub.
    """
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = stored(pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct(), "component-nodes")
    now = stored(pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .distinct(), "component-edges")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        now = stored(small, "component-edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        state = seen
    found = now.groupBy("u").agg(F.min("v").alias("m"))
    return nodes.join(found, nodes["node"] == found["u"], "left").select(
        "node", F.coalesce("m", "node").alias("component"))
