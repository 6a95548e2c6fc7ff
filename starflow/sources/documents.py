"""Document collections stored as folders of JSON Lines files.

A collection is a folder ``<root>/<collection>``; each document is one JSON
object, and a field whose value is null is left out of the document.  Reading
infers the schema across all documents, so a field missing from some
documents reads as null there.  Where a document-database connector is
installed, the same DataFrames can be read and written through it instead.

Filters use a small document-query vocabulary: equality, ``$eq $ne $gt $gte
$lt $lte $in $nin $exists $and $or`` and dotted paths into nested documents,
each turned into an ordinary Spark ``Column`` so that it can be pushed down to
the scan.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import path_exists
from .files import read_json_arrays

_COMPARISONS = {
    "$eq": lambda c, v: c == F.lit(v),
    "$gt": lambda c, v: c > F.lit(v),
    "$gte": lambda c, v: c >= F.lit(v),
    "$lt": lambda c, v: c < F.lit(v),
    "$lte": lambda c, v: c <= F.lit(v),
    "$ne": lambda c, v: (c != F.lit(v)) | c.isNull(),
    "$in": lambda c, v: c.isin(list(v)),
    "$nin": lambda c, v: ~c.isin(list(v)) | c.isNull(),
    "$exists": lambda c, v: c.isNotNull() if v else c.isNull(),
}


def _has_field(schema: StructType, path: str) -> bool:
    current: Any = schema
    for part in path.split("."):
        if not isinstance(current, StructType):
            return False
        match = [f for f in current.fields if f.name.lower() == part.lower()]
        if not match:
            return False
        current = match[0].dataType
    return True


def _field(df: DataFrame, path: str) -> Column:
    """The column at a dotted path, or a null literal when the field is absent."""
    return F.col(path) if _has_field(df.schema, path) else F.lit(None)


def condition(df: DataFrame, conditions: dict[str, Any]) -> Column:
    """A filter ``Column`` for a document-query condition mapping."""
    parts: list[Column] = []
    for key, value in conditions.items():
        if key == "$and":
            parts.append(reduce(lambda a, b: a & b, [condition(df, c) for c in value]))
        elif key == "$or":
            parts.append(reduce(lambda a, b: a | b, [condition(df, c) for c in value]))
        elif key.startswith("$"):
            raise ValueError(f"unsupported top-level operator {key}")
        elif isinstance(value, dict) and value and all(k.startswith("$") for k in value):
            column = _field(df, key)
            for op, operand in value.items():
                if op not in _COMPARISONS:
                    raise ValueError(f"unsupported operator {op}")
                parts.append(_COMPARISONS[op](column, operand))
        else:
            parts.append(_field(df, key) == F.lit(value))
    if not parts:
        return F.lit(True)
    # A comparison with a missing (null) field is null; treat that as no match.
    return F.coalesce(reduce(lambda a, b: a & b, parts), F.lit(False))


def find(df: DataFrame, conditions: dict[str, Any] | None = None,
         projection: dict[str, int] | None = None,
         sort: list[tuple[str, int]] | None = None) -> DataFrame:
    """Filter, sort and project documents; each argument takes effect on its own.

    ``projection`` is an include map (``{field: 1}``; absent fields come back as
    null) or an exclude map (``{field: 0}``).  ``sort`` is a list of ``(field, 1
    or -1)``; nulls sort lowest, so they come first ascending and last
    descending.
    """
    out = df
    if conditions:
        out = out.filter(condition(out, conditions))
    if sort:
        order = []
        for name, direction in sort:
            column = _field(out, name)
            order.append(column.asc_nulls_first() if direction >= 0 else column.desc_nulls_last())
        out = out.orderBy(*order)
    if projection:
        included = [k for k, v in projection.items() if v]
        excluded = [k for k, v in projection.items() if not v]
        if included and excluded:
            raise ValueError("a projection either includes or excludes fields")
        if included:
            out = out.select(*[_field(out, k).alias(k.split(".")[-1]) for k in included])
        else:
            out = out.drop(*excluded)
    return out


class DocumentStore:
    """Named collections of JSON documents under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, collection: str) -> str:
        return f"{self.root}/{collection}"

    def read(self, collection: str, schema: str | StructType | None = None) -> DataFrame:
        """The whole collection; the schema is inferred unless given."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(self.path(collection))

    def write(self, collection: str, documents: DataFrame) -> None:
        """Replace the collection's documents with ``documents`` (null fields left out)."""
        documents.write.mode("overwrite").option("ignoreNullFields", True).json(self.path(collection))

    def replace_collections(self, files: dict[str, str]) -> DataFrame:
        """Empty and refill each collection from its JSON array file.

        Every input file is resolved before any collection changes, so a missing
        file fails the call with all collections untouched.  Returns one row per
        collection with its document count after the load; an empty mapping
        changes nothing and returns no rows.
        """
        missing = [path for path in files.values() if not path_exists(self.spark, path)]
        if missing:
            raise FileNotFoundError(f"input files not found: {missing}")
        for collection, path in files.items():
            self.write(collection, read_json_arrays(self.spark, path, recursiveFileLookup="true"))
        counts = [self.read(c).agg(F.count(F.lit(1)).alias("documents"))
                  .select(F.lit(c).alias("collection"), "documents") for c in files]
        if not counts:
            return self.spark.createDataFrame([], "collection STRING, documents BIGINT")
        return reduce(DataFrame.unionByName, counts)
