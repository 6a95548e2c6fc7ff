"""Reading landed JSON files as a stream, with lineage columns.

The landing folder receives multi-line JSON array files; the stream picks up
each new file once (the checkpoint of the writing query records which files
were taken).  Files are taken oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.lineage import source_path, with_lineage

# Format of microsecond timestamps in landed records: 2015-01-04T16:19:05.165095Z
LANDED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def suit_small_files(spark: SparkSession) -> None:
    """Let a few tasks list and read many small files; values that the session chose stay.

    A file stream hands every micro-batch its new files by name, and Spark
    checks them with a parallel listing job of up to 10,000 tasks: one task per
    file for a landing of small files.  That job is capped at the cluster's
    default parallelism.  Opening a file counts as reading 4 MB, which gives a
    task some thirty small files; at 256 KB it gets hundreds, and writes them as
    one larger file.

    The checkpoint names every file taken so far, and Spark rewrites all of
    these names after every tenth micro-batch, on the driver.  For a large landing
    that takes longer each time, so it happens after every hundredth.

    Folders are listed by tasks, not one after the other on the driver, from nine
    folders on a level (the months of a year) instead of 33.
    """
    for key, default, value in (
            ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000",
             str(max(8, spark.sparkContext.defaultParallelism))),
            ("spark.sql.files.openCostInBytes", "4194304b", "262144b"),
            ("spark.sql.streaming.fileSource.log.compactInterval", "10", "100"),
            ("spark.sql.sources.parallelPartitionDiscovery.threshold", "32", "8")):
        if spark.conf.get(key) == default:
            spark.conf.set(key, value)


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType | str,
                 max_files_per_trigger: int | None = 10_000, **options: str) -> DataFrame:
    """A streaming DataFrame over the JSON array files below ``landing_dir``.

    Sub-folders are searched (landings are often laid out by date).  Files of
    any age are taken, so a restarted stream also picks up files older than the
    newest one it has seen.  A large backlog is taken in several micro-batches, as
    the driver lists all files of one at once, and those of the last one again
    when the stream restarts; None takes all that there is in one.
    """
    suit_small_files(spark)
    reader = (spark.readStream.schema(schema)
              .option("multiLine", True)
              .option("recursiveFileLookup", True)
              .option("maxFileAge", "36500d")
              .option("timestampFormat", LANDED_TIMESTAMP_FORMAT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.json(landing_dir)


__all__ = ["LANDED_TIMESTAMP_FORMAT", "read_landing", "source_path", "with_lineage"]
