"""Contiguous shards of near-equal byte size, from global prefix sums.

Rows are put in a global order by range partitions.  Each partition's byte and
row totals (one row per partition) are summed up to give every partition its
place on one long byte line, on which each row then finds its own place with a
running sum inside its partition.  The line is cut at equal distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored


def shard_by_bytes(rows: DataFrame, size: Column, n_shards: int = 16,
                   order_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    ``size`` is the byte size of a row; null or negative sizes count as 0.  A
    row lies in the shard that holds its middle byte, so a shard departs from
    the target by one row at most, however large that row is.  Null keys come
    first; equal keys and repeated rows are all kept, in the order they were
    read, and may be split between shards.  An empty table gives an empty
    result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    work = (rows.drop("shard", "slot")
            .withColumn("__bytes", F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)))
            .withColumn("__read", F.monotonically_increasing_id()))
    order = [F.col(c) for c in (*order_by, "__read")]
    ranged = stored(work.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "shards")

    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = (ranged.groupBy("__part").agg(F.sum("__bytes").alias("bytes"), F.count("*").alias("rows"))
              .select("__part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("__bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__rows_before"),
                      F.greatest(F.sum("bytes").over(everything), F.lit(1)).alias("__total")))

    inside = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.withColumn("__up_to", F.sum("__bytes").over(inside))
              .withColumn("__row", F.count("*").over(inside))
              .join(F.broadcast(totals), "__part")  # one row per partition
              .withColumn("__row", F.col("__row") + F.col("__rows_before") - 1)
              .withColumn("__middle", 2 * (F.col("__bytes_before") + F.col("__up_to")) - F.col("__bytes"))
              .withColumn("shard", F.least(F.lit(n_shards - 1), F.expr(
                  f"(__middle * {n_shards}L) div (2 * __total)")).cast("int")))
    starts = placed.groupBy("shard").agg(F.min("__row").alias("__first"))
    return (placed.join(F.broadcast(starts), "shard")  # one row per shard
            .withColumn("slot", F.col("__row") - F.col("__first"))
            .select(*[c for c in work.columns if c not in ("__bytes", "__read")], "shard", "slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, 16 shards by UTF-8 size.

    ``text_crc32`` is the checksum of the text a shard reader should find; a
    null text has size 1 (its line end) and the checksum of no bytes, 0.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_bytes(documents, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
