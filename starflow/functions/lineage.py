"""Lineage columns: when a record was taken in and which file it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import local_path


def _uri_path(path: str) -> str:
    """The path part of a location, without scheme or authority."""
    local = local_path(path)
    if local is not None:
        return local.rstrip("/")
    rest = path.split("://", 1)[1]
    return "/" + rest.split("/", 1)[1].rstrip("/") if "/" in rest else "/"


def source_path(relative_to: str | None = None) -> Column:
    """The path of the file each row was read from, optionally relative to a root.

    Must be selected straight from a file source, before any join.
    """
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))  # a plus stays a plus
    path = F.when(uri.contains("%"), decoded).otherwise(uri)  # worked out for every row, and few paths are encoded
    if relative_to is None:
        return path
    marker = _uri_path(relative_to) + "/"
    relative = path.substr(F.instr(path, marker) + F.lit(len(marker)), F.lit(2**31 - 1))
    # Nearly all files lie right below the root under plain names: those paths are cut, not searched.
    root = f"file://{marker}" if local_path(relative_to) is not None else relative_to.rstrip("/") + "/"
    rest = F.substring(uri, len(root) + 1, 2**31 - 1)
    return (F.when(uri.startswith(root) & ~uri.contains("%"), rest)
            .when(path.contains(marker), relative).otherwise(path))


def receipt_time() -> Column:
    """The time of the micro-batch (or batch query) that takes the row in."""
    return F.current_timestamp()


def with_lineage(df: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Add ``receipt_time`` (the micro-batch's time) and ``source_file``.

    All rows taken in one micro-batch share one ``receipt_time``; later batches
    never get an earlier one.
    """
    return df.select("*", receipt_time().alias("receipt_time"),
                     source_path(relative_to).alias("source_file"))
