"""Prepares the documents table for training: each stage works on what the one before it kept.

Stages take (spark, documents, tables_dir).  All but the last give the columns
of documents back, in their order; the last gives packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.common import read_table, stored, unused_name, with_place
from starflow.llm.language_id import identify_languages
from starflow.llm.mixing import mix_sources
from starflow.llm.packing import pack_documents
from starflow.llm.personal_data import redacted
from starflow.llm.shingle_join import shingle_groups


def known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; ``lang`` is filled in where it is missing."""
    found = unused_name(documents, "language")
    return identify_languages(documents, found).where(f"not {found}.rejected").withColumn(
        "lang", F.coalesce("lang", f"{found}.lang")).select(documents.columns)


def one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id.

    Rows are told apart by their places, as ids may repeat or be null; a row
    without an id stays only where no other of its group has one.
    """
    place = unused_name(documents, "place")
    rows = with_place(documents, place)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(place).alias("place"))
    away = shingle_groups(rows.select(row.alias("doc_id"), "text")).where(
        "doc_id.place <> component_id.place").select(F.col("doc_id.place").alias(place))
    return rows.join(away, place, "left_anti").select(documents.columns)


def without_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return documents.withColumn("text", redacted(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns)


def mixed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order of the source mix, over the files and inside each.

    Only ids and sources are scheduled; texts move once to join their places
    and once into order.  Repeated rows share a place.
    """
    key, position = unused_name(documents, "key"), unused_name(documents, "position")
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    places = mix_sources(keyed.select("doc_id", "source", F.col(key).alias("key"))).groupBy(F.col("key").alias(key)).agg(
        F.min("position").alias(position))
    return (keyed.join(places, key).repartitionByRange(position)
            .sortWithinPartitions(position).select(documents.columns))


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences of 1,024 tokens.

    Sequences are numbered in the stored order of the documents, which is that of the source mix.
    """
    place = unused_name(documents, "place")
    return pack_documents(with_place(documents, place), keep_ids=True, order_by=place)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("personal data", without_personal_data),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in turn over the documents table, each result stored in the shared folder and read back."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
