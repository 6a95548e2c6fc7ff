"""Stream schemas: infer once, apply type hints, keep the result for later runs.

A file stream needs its schema up front.  The first run infers it from the
landed JSON files, merges the type hints over it and saves it as JSON at the
schema location; later runs reuse the saved schema unchanged, so the bronze
table keeps a fixed shape until a full refresh deletes the schema location.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..session import path_exists, read_text, write_text
from .landing import suit_small_files

SCHEMA_FILE = "_schema.json"


def parse_hints(hints: str | list[str] | None) -> StructType:
    """Hints as DDL: ``"a INT, b STRING"`` or a list of ``"name TYPE"`` strings.

    Every hint applies (a list is joined, never reduced to its last entry).
    """
    if not hints:
        return StructType([])
    ddl = hints if isinstance(hints, str) else ", ".join(hints)
    return StructType.fromDDL(ddl)


def apply_hints(schema: StructType, hints: str | list[str] | None) -> StructType:
    """Override field types with hints, matching names ignoring case.

    The data's spelling of a name is kept.  A hinted field absent from the data
    is appended, so it reads as null.
    """
    hinted = {f.name.lower(): f for f in parse_hints(hints).fields}
    fields = []
    for f in schema.fields:
        hint = hinted.pop(f.name.lower(), None)
        fields.append(StructField(f.name, hint.dataType, True) if hint else f)
    fields += [StructField(h.name, h.dataType, True) for h in hinted.values()]
    return StructType(fields)


def infer_json_schema(spark: SparkSession, path: str, **options: str) -> StructType:
    """The schema Spark infers for the JSON records in all files below ``path``.

    The files are read whole, in parallel, and Spark infers the types across all
    tasks.  A multi-line JSON read infers with a fixed handful of tasks, which
    becomes the slowest step of a landing with thousands of small files.  An
    empty or missing folder gives an empty schema instead of an error.
    """
    if not path_exists(spark, path):
        return StructType([])
    suit_small_files(spark)
    return _schema_of_arrays(spark, path, options) or _schema_of_records(spark, path, options)


def _schema_of_arrays(spark: SparkSession, path: str, options: dict[str, str]) -> StructType | None:
    """The schema of a landing in which every file is an array of objects; None if one is not.

    Any other text counts as a corrupt record here, and so does an array that
    holds other things than objects.
    """
    text = F.col("content").cast("string")
    is_array = text.startswith("[") | F.regexp_like(F.substring(text, 1, 1000), F.lit(r"^\s*\["))
    has_more = text.contains("\n[") | text.contains("\r[")  # perhaps one array a line
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    texts = files.select(F.when(is_array & ~has_more, text).otherwise("not an array"))
    reader = spark.read
    for key, value in {**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}.items():
        reader = reader.option(key, value)
    strings = getattr(texts._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    found = StructType.fromJson(json.loads(reader._jreader.json(strings).schema().json()))
    return found if found.fields and "_corrupt_record" not in found.fieldNames() else None


def _schema_of_records(spark: SparkSession, path: str, options: dict[str, str]) -> StructType:
    """The schema of a landing of any JSON files.

    JSON lines are split into records, and so are arrays that hold other things
    than objects (which are left out); an array of objects goes on as it is.
    """
    rows = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True).rdd

    def records(partition):
        import json
        for row in partition:
            text = row[0] or ""
            try:
                parsed = json.loads(text)
            except ValueError:
                yield from (line for line in text.splitlines() if line.strip())
                continue
            items = parsed if isinstance(parsed, list) else [parsed]
            if all(isinstance(item, dict) for item in items):
                yield text
            else:
                yield from (json.dumps(item) for item in items if isinstance(item, dict))

    texts = rows.mapPartitions(records)
    reader = spark.read
    for key, value in options.items():
        reader = reader.option(key, value)
    inferred = reader.json(texts).schema
    return StructType([f for f in inferred.fields if f.name != "_corrupt_record"])


def resolve_schema(spark: SparkSession, landing_dir: str, schema_location: str,
                   hints: str | list[str] | None = None, **options: str) -> StructType:
    """The saved schema if there is one; otherwise infer, apply hints and save."""
    saved = f"{schema_location.rstrip('/')}/{SCHEMA_FILE}"
    if path_exists(spark, saved):
        return StructType.fromJson(json.loads(read_text(spark, saved)))
    found = infer_json_schema(spark, landing_dir, **options)
    schema = apply_hints(found, hints)
    if found.fields:  # an empty landing says nothing about later files
        write_text(spark, saved, schema.json())
    return schema


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per field: column_name as spelled, data_type in lower-case SQL form."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name STRING, data_type STRING")


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with every field of ``schema`` present; absent ones are typed nulls."""
    have = {c.lower() for c in df.columns}
    out = df
    for f in schema.fields:
        if f.name.lower() not in have:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out
