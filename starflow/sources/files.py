"""File sources: landed CSV and JSON array files, and the landing inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, infer_schema: bool = True, schema: str | None = None,
             **options: str) -> DataFrame:
    """Read CSV files with a header line.

    Column names come from the header; types are inferred unless ``schema`` is
    given (declaring the schema skips the extra inference pass, which matters
    for large landings).  Leading and trailing spaces of values are kept;
    a doubled quote inside a quoted value is one quote.
    """
    reader = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str | None = None,
                     **options: str) -> DataFrame:
    """One row per element of multi-line JSON array files.

    Each file is parsed as a whole (``multiLine``), so a file is one task; many
    files spread over many tasks.  Elements missing a field give null there.
    """
    reader = spark.read.option("multiLine", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files below ``path`` with their size and modification time.

    Uses the ``binaryFile`` source with only metadata columns selected, so the
    file contents are not read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")


def file_inventory(feed: DataFrame, file_col: str = "landed_file",
                   time_col: str = "landed_at") -> DataFrame:
    """One row per landed file of a record table: path, arrival time, record count."""
    return (feed.groupBy(F.col(file_col).alias("path"))
            .agg(F.min(time_col).alias("landed_at"), F.count(F.lit(1)).alias("records")))
