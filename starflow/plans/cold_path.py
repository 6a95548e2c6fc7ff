"""The cold path: load the dimension tables from their sources into the warehouse.

Person and place tables come from a relational source and are snapshotted
only if absent; area statistics go through a document collection; incident
facts come from landed CSV files.  Keyed tables are written hash-bucketed on
their key, so the stream's joins against them do not shuffle the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.cleaning import typed
from ..operators.keys import assign_file_order_keys
from ..sources.documents import DocumentStore
from ..sources.files import read_csv
from ..tables import AREA_COLUMNS, AREA_TYPES, CAUSE_COLUMNS, FIRST_INCIDENT
from . import facts
from .warehouse import Warehouse

PERSON_COMMENT = "Person dimension, copied from the relational source"
PLACE_COMMENT = "Place dimension, copied from the relational source"


def population_from_documents(documents: DataFrame) -> DataFrame:
    """Area documents as typed rows: ``population_ID`` and the nine values.

    Text values are trimmed, markers become null and numbers are parsed; values
    already stored as numbers are cast.  Fields missing from every document
    come back as null.
    """
    fields = {f.name.lower(): f for f in documents.schema.fields}
    cols = [F.col("population_ID").cast("bigint").alias("population_ID")]
    for c in AREA_COLUMNS:
        f = fields.get(c.lower())
        if f is None:
            cols.append(F.lit(None).cast(AREA_TYPES[c]).alias(c))
        elif isinstance(f.dataType, StringType):
            cols.append(typed(F.col(f.name), AREA_TYPES[c]).alias(c))
        else:
            cols.append(F.col(f.name).try_cast(AREA_TYPES[c]).alias(c))
    return documents.select(*cols)


def incident_facts_from_csv(scan: DataFrame, start: int = FIRST_INCIDENT) -> DataFrame:
    """Rows of landed incident CSV files keyed from ``start`` in file order."""
    keyed = assign_file_order_keys(scan, "incident_ID", start)
    return keyed.select("incident_ID", *CAUSE_COLUMNS)


def load_area_facts(wh: Warehouse, store: DocumentStore, files: dict[str, str],
                    collection: str = "population_facts", buckets: int | None = None) -> DataFrame:
    """Replace the area collection from its landed file, read it back, overwrite the table."""
    store.replace_collections(files)
    wh.overwrite("population_facts", population_from_documents(store.read(collection)),
                 bucket_by="population_ID", buckets=buckets)
    return wh.table("population_facts")


def load_cause_facts(wh: Warehouse, csv_path: str, buckets: int | None = None) -> DataFrame:
    """Read the landed incident CSV (header names), key it, overwrite incident_facts."""
    scan = read_csv(wh.spark, csv_path)
    wh.overwrite("incident_facts", incident_facts_from_csv(scan), bucket_by="incident_ID", buckets=buckets)
    return wh.table("incident_facts")


def load_dimensions(wh: Warehouse, person_source: DataFrame, place_source: DataFrame,
                    store: DocumentStore, area_files: dict[str, str], cause_csv_path: str,
                    buckets: int | None = None) -> DataFrame:
    """The whole cold path; returns one row per warehouse table with its row count."""
    wh.snapshot_if_absent("victim", person_source, comment=PERSON_COMMENT, bucket_by="victim_id",
                          buckets=buckets)
    wh.snapshot_if_absent("location", place_source, comment=PLACE_COMMENT, bucket_by="location_id",
                          buckets=buckets)
    load_area_facts(wh, store, area_files, buckets=buckets)
    load_cause_facts(wh, cause_csv_path, buckets=buckets)
    return wh.row_counts()


def load_dimensions_from_lines(wh: Warehouse, person: DataFrame, place: DataFrame,
                               cause_lines: DataFrame, area_lines: DataFrame,
                               buckets: int | None = None) -> None:
    """Load the four dimensions when the landed files are already held as line tables.

    Same tables as :func:`load_dimensions`: persons and places snapshotted if
    absent, incident and area facts keyed in load order and overwritten, all
    bucketed on their keys.
    """
    wh.snapshot_if_absent("victim", person, comment=PERSON_COMMENT, bucket_by="victim_id", buckets=buckets)
    wh.snapshot_if_absent("location", place, comment=PLACE_COMMENT, bucket_by="location_id", buckets=buckets)
    wh.overwrite("incident_facts", facts.incident_facts(cause_lines), bucket_by="incident_ID", buckets=buckets)
    wh.overwrite("population_facts", facts.population_facts(area_lines), bucket_by="population_ID",
                 buckets=buckets)
