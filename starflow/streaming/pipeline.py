"""The hot path: landed JSON files through bronze, silver and gold.

* **bronze** appends every landed record, unchanged, with ``receipt_time`` and
  ``source_file``; a checkpoint records the files taken, so each file is taken
  once across restarts;
* **silver** reads bronze's appended rows as a stream and inner-joins them to
  the four dimensions (person, place, incident facts, area facts); its own
  checkpoint records how far bronze was read;
* **rejects** quarantines the records silver drops, naming the first
  dimension each one fails;
* **gold** reports are batch reads of the committed silver table; the
  per-person counts can also be kept current by a stateful stream.

Every stage writes to an external table with its own checkpoint, all in one
folder, the pipeline's home.  A full refresh moves to a new home and runs again.

When persons or places arrive late, a replay tries the quarantined records
again.  Its result is one folder with the state of every record ever rejected;
a record counts as silver or as rejected by what that folder says, so moving
records from one to the other is a single step.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.cleaning import cast_bigint
from ..operators import reports
from ..operators.star import Dimension, enrich, failing
from ..plans.table_list import TableList
from ..plans.warehouse import Warehouse, same_path
from ..session import delete_own_path, is_own_path, make_dirs, path_exists
from ..tables import FEED_COLUMNS, FEED_DDL
from .landing import read_landing, with_lineage
from .schema import resolve_schema
from .sinks import append_batches, append_to_table, current_counts, drain, running_counts_to_table

# Declared types of the landed record; inferred types of other fields are kept.
FEED_HINTS = FEED_DDL

SILVER_COLUMNS = [
    "victim_ID", "VictimName", "VictimAge", "VictimRace",
    "population_size", "share_white", "share_black", "share_hispanic", "poverty_rate",
    "unemployment_rate", "college_degree_rate", "median_personal_income",
    "law_enforcement_agency", "armed", "cause",
    "location_ID", "street_address", "city", "state",
    "Incident_ID", "population_facts_ID",
]
GOLD_PERSON_KEYS = ["victim_ID", "VictimName", "VictimAge", "VictimRace"]


def dimensions_of(victim: DataFrame, location: DataFrame, incident_facts: DataFrame,
                  population_facts: DataFrame) -> list[Dimension]:
    """The four dimensions of silver over the given tables, in matching order.

    How they are joined is left to Spark, which knows the size of stored
    tables; large ones are bucketed on their key.
    """
    def side(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.select(*columns)

    area_values = ["population_size", "share_white", "share_black", "share_hispanic", "poverty_rate",
                   "unemployment_rate", "college_degree_rate", "median_personal_income"]
    return [
        Dimension("victim", side(victim, ["victim_id", "name", "age", "race"]), "victim_id",
                  cast_bigint("_victim_text"),
                  {"victim_ID": "victim_id", "VictimName": "name", "VictimAge": "age", "VictimRace": "race"}),
        Dimension("location", side(location, ["location_id", "street_address", "city", "state"]),
                  "location_id", "_location_key",
                  {"location_ID": "location_id", "street_address": "street_address",
                   "city": "city", "state": "state"}),
        Dimension("incident", side(incident_facts, ["incident_ID", "law_enforcement_agency", "armed", "cause"]),
                  "incident_ID", "_incident_key",
                  {"law_enforcement_agency": "law_enforcement_agency", "armed": "armed", "cause": "cause"}),
        Dimension("area", side(population_facts, ["population_ID", *area_values]),
                  "population_ID", "_area_key", {c: c for c in area_values}),
    ]


def silver_dimensions(wh: Warehouse) -> list[Dimension]:
    """The four dimensions of silver, read from the warehouse as they stand now."""
    return dimensions_of(wh.table("victim"), wh.table("location"), wh.table("incident_facts"),
                         wh.table("population_facts"))


def _keys_of(records: DataFrame) -> DataFrame:
    """Record ids under the names the dimension joins use."""
    return records.select(
        "*",
        F.col("victim_ID").alias("_victim_text"),
        F.col("location_ID").alias("_location_key"),
        F.col("Incident_ID").alias("_incident_key"),
        F.col("population_facts_ID").alias("_area_key"),
    )


def enrich_records(records: DataFrame, dimensions: list[Dimension]) -> DataFrame:
    """Silver rows: records that find all four dimensions, with their columns."""
    keys = _keys_of(records.select("Incident_ID", "population_facts_ID", "victim_ID", "location_ID")) \
        .drop("victim_ID", "location_ID")
    return enrich(keys, dimensions).select(*SILVER_COLUMNS)


def reject_records(records: DataFrame, dimensions: list[Dimension], store_keys: bool = False) -> DataFrame:
    """Records that silver drops, with the first dimension each one fails (see :func:`failing`)."""
    return (failing(_keys_of(records), dimensions, store_keys=store_keys)
            .drop("_victim_text", "_location_key", "_incident_key", "_area_key"))


def gold_victim_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per person (id, name, age, race), most first; the count is ``victimID``."""
    counts = reports.count_by(silver, GOLD_PERSON_KEYS, "victim_ID", "victimID")
    return reports.ordered(counts, [F.desc("victimID")])


def gold_area_victim_counts(silver: DataFrame) -> DataFrame:
    """Each silver row's cause, armed and poverty rate with its area's victim count.

    Ordered by area number, descending; the area number is not returned.
    """
    rows = silver.select("Incident_ID", "cause", "armed", "poverty_rate", "population_facts_ID", "victim_ID")
    joined = reports.with_group_count(rows, "population_facts_ID", "victim_ID", "victim_count")
    shaped = joined.select("Incident_ID", F.col("cause").alias("CauseOfDeath"), "armed", "poverty_rate",
                           "victim_count", "population_facts_ID")
    return reports.ordered(shaped, [F.desc("population_facts_ID")],
                           ["Incident_ID", "CauseOfDeath", "armed", "poverty_rate", "victim_count"])


@dataclass
class HotPath:
    """Bronze, silver, rejects and gold for one landing folder and one warehouse.

    ``landing_root`` is the folder landed paths are relative to; records are
    read from ``landing_dir`` (a folder below it).  ``processing_time`` keeps
    the stages running on that trigger; by default each run takes what is
    available and stops.  ``max_files_per_trigger`` bounds each micro-batch
    (landed files for bronze, bronze files for silver), so a large backlog is
    taken in several commits rather than one unbounded batch.
    """

    spark: SparkSession
    warehouse: Warehouse
    landing_dir: str
    landing_root: str | None = None
    hints: str | list[str] | None = FEED_HINTS
    max_files_per_trigger: int | None = 10_000
    processing_time: str | None = None
    bronze_table: str = "incident_bronze"
    silver_table: str = "incident_silver"
    rejects_table: str = "incident_rejects"
    gold_counts_table: str = "gold_victim_counts"

    def __post_init__(self) -> None:
        # Every plan of a run must come from one session: a stream of this
        # session joined to tables read through another session's catalog can
        # silently lose rows.  Rebind the warehouse to this session.
        if self.warehouse.spark is not self.spark:
            self.warehouse = Warehouse(self.spark, self.warehouse.database, self.warehouse.location,
                                       self.warehouse.fmt)

        self._state = TableList(self.spark, f"{self.warehouse.location}/_hot_path")

    # -------------------------------------------------------------- paths
    def home(self) -> str:
        """The folder of the stages' tables and checkpoints; each full refresh takes a new one."""
        return self._state.read().get("home", {}).get("path", self.warehouse.location)

    def checkpoint(self, stage: str) -> str:
        return f"{self.home()}/_checkpoints/{stage}"

    @property
    def schema_location(self) -> str:
        return f"{self.home()}/_schemas/bronze"

    def gold_counts_path(self) -> str:
        return f"{self.home()}/{self.gold_counts_table.lower()}"

    def _stage_path(self, table: str) -> str:
        """Where a stage's table is stored; the catalog forgets an entry from before a refresh."""
        path = f"{self.home()}/{table.lower()}"
        known = self.warehouse.table_location(table)
        if known and not same_path(known, path):
            self.spark.sql(f"DROP TABLE {self.warehouse.qualified(table)}")
            known = None
        if not known and path_exists(self.spark, f"{path}/_spark_metadata"):  # written by an earlier session
            self.spark.catalog.createTable(self.warehouse.qualified(table), path=path, source=self.warehouse.fmt)
        elif not known and table == self.rejects_table and path_exists(self.spark, path):
            self.spark.catalog.createTable(self.warehouse.qualified(table), path=path, source="parquet",
                                           schema=StructType.fromDDL(f"{FEED_DDL}, reason STRING"),
                                           recursiveFileLookup="true")
        return path

    def _stored(self, table: str) -> DataFrame:
        self._stage_path(table)
        return self.warehouse.table(table, refresh=True)

    # -------------------------------------------------------------- bronze
    def landing_schema(self) -> StructType:
        return resolve_schema(self.spark, self.landing_dir, self.schema_location, self.hints)

    def raw_stream(self) -> DataFrame:
        """Landed records as a stream, known columns first in their declared order."""
        schema = self.landing_schema()
        stream = read_landing(self.spark, self.landing_dir, schema, self.max_files_per_trigger)
        known = [c for c in FEED_COLUMNS if c.lower() in {f.name.lower() for f in schema.fields}]
        others = [f.name for f in schema.fields if f.name.lower() not in {c.lower() for c in known}]
        return stream.select(*known, *others, "_metadata")

    def bronze_stream(self) -> DataFrame:
        raw = self.raw_stream()
        return with_lineage(raw, self.landing_root).drop("_metadata")

    def _finish(self, query: StreamingQuery) -> StreamingQuery:
        """Wait for an available-now run; hand back a continuous one still running."""
        if self.processing_time is None:
            drain(query)
        return query

    def run_bronze(self) -> StreamingQuery:
        """Append newly landed records to bronze (waiting until committed unless continuous)."""
        return self._finish(append_to_table(
            self.bronze_stream(), self.warehouse.qualified(self.bronze_table),
            self._stage_path(self.bronze_table), self.checkpoint("bronze"),
            processing_time=self.processing_time))

    # -------------------------------------------------------------- silver
    def changes(self, table: str) -> DataFrame:
        """A stage table's appended rows as a stream, in bounded micro-batches."""
        reader = self.spark.readStream
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.table(self.warehouse.qualified(table))

    def bronze_changes(self) -> DataFrame:
        """Bronze's appended rows as a stream."""
        return self.changes(self.bronze_table)

    def silver_stream(self) -> DataFrame:
        return enrich_records(self.bronze_changes(), silver_dimensions(self.warehouse))

    def run_silver(self) -> StreamingQuery:
        """Enrich bronze rows not yet taken and append them to silver."""
        return self._finish(append_to_table(
            self.silver_stream(), self.warehouse.qualified(self.silver_table),
            self._stage_path(self.silver_table), self.checkpoint("silver"),
            processing_time=self.processing_time))

    def run_rejects(self) -> StreamingQuery:
        """Append bronze rows that silver drops to the quarantine table.

        Few records fail, so each micro-batch is searched by its keys alone.  A
        quarantine that was begun as a plain stream goes on as one.
        """
        records, path = self.bronze_changes().select(*FEED_COLUMNS), self._stage_path(self.rejects_table)
        if path_exists(self.spark, f"{path}/_spark_metadata"):
            return self._finish(append_to_table(
                reject_records(records, silver_dimensions(self.warehouse)), self.warehouse.qualified(self.rejects_table),
                path, self.checkpoint("rejects"), processing_time=self.processing_time))
        make_dirs(self.spark, path)
        self._stage_path(self.rejects_table)

        def rejected(batch: DataFrame) -> DataFrame:
            wh = Warehouse(batch.sparkSession, self.warehouse.database, self.warehouse.location, self.warehouse.fmt)
            return reject_records(batch, silver_dimensions(wh), store_keys=True)

        return self._finish(append_batches(records, rejected, path, self.checkpoint("rejects"), self.processing_time))

    # -------------------------------------------------------------- gold
    def bronze(self) -> DataFrame:
        """The committed bronze rows."""
        return self._stored(self.bronze_table)

    def silver(self) -> DataFrame:
        """The committed silver rows, with those that replays moved there."""
        streamed, replayed = self._stored(self.silver_table), self.replayed()
        if replayed is None:
            return streamed
        return streamed.unionByName(replayed.filter("reason IS NULL").select("silver.*"))

    def rejects(self) -> DataFrame:
        """The quarantined rows, with the reason that the latest try gave."""
        replayed = self.replayed()
        waiting = self._new_rejects(replayed).select(*FEED_COLUMNS, F.col("first_reason").alias("reason"))
        if replayed is None:
            return waiting
        return waiting.unionByName(replayed.filter("reason IS NOT NULL").select("record.*", "reason"))

    # -------------------------------------------------------------- replay
    def replayed(self) -> DataFrame | None:
        """The state of all records that replays have tried, or None before the first one.

        Has ``record`` (as landed), ``first_reason``, ``reason`` (null once it is
        silver), ``silver`` (its silver row) and ``rejects_file``.
        """
        state = self._state.read().get("replayed")
        return self.spark.read.format(self.warehouse.fmt).load(state["path"]) if state else None

    def _new_rejects(self, replayed: DataFrame | None) -> DataFrame:
        """Rejected rows in files that no replay has read; each file is read whole or not at all."""
        rows = self._stored(self.rejects_table).select(
            *FEED_COLUMNS, F.col("reason").alias("first_reason"), F.col("_metadata.file_path").alias("rejects_file"))
        return rows if replayed is None else rows.join(
            replayed.select("rejects_file").distinct(), "rejects_file", "left_anti")

    def replay_rejects(self) -> DataFrame:
        """Try all quarantined records again with the dimensions as they are now; returns :meth:`replayed`.

        Records that match all dimensions become silver, the others get their
        current reason.  Streamed rows and checkpoints stay as they are.  The
        new state is written whole before it counts, so a run that fails changes
        nothing, and another replay over the same dimensions changes nothing
        either.  Work follows the number of rejected records, not of all.
        """
        before, dimensions = self.replayed(), silver_dimensions(self.warehouse)
        tried = ["first_reason", "rejects_file"]
        waiting = self._new_rejects(before).select(*FEED_COLUMNS, *tried)
        if before is not None:
            waiting = waiting.unionByName(before.filter("reason IS NOT NULL").select("record.*", *tried))
        keys = _keys_of(waiting).select(
            F.struct(*FEED_COLUMNS).alias("record"), *tried, "_victim_text", "_location_key", "_incident_key", "_area_key",
            "Incident_ID", "population_facts_ID")
        moved = enrich(keys, dimensions).select(
            "record", *tried, F.lit(None).cast("string").alias("reason"), F.struct(*SILVER_COLUMNS).alias("silver"))
        row_type = moved.schema["silver"].dataType
        still = reject_records(waiting, dimensions).select(
            F.struct(*FEED_COLUMNS).alias("record"), *tried, "reason", F.lit(None).cast(row_type).alias("silver"))
        state = moved.unionByName(still)
        if before is not None:
            state = state.unionByName(before.filter("reason IS NULL"))
        path = f"{self.home()}/replayed/{uuid.uuid4().hex[:8]}"
        state.write.format(self.warehouse.fmt).save(path)
        self._state.change({"replayed": {"path": path}})
        return self.replayed()

    def gold_victim_counts(self) -> DataFrame:
        return gold_victim_counts(self.silver())

    def gold_area_victim_counts(self) -> DataFrame:
        return gold_area_victim_counts(self.silver())

    def run_gold_counts_stream(self) -> StreamingQuery:
        """Update the running per-person counts from silver rows not yet counted."""
        counts = (self.changes(self.silver_table).groupBy(*GOLD_PERSON_KEYS)
                  .agg(F.count("victim_ID").alias("victimID")))
        return self._finish(running_counts_to_table(counts, GOLD_PERSON_KEYS, self.gold_counts_path(),
                                                    self.checkpoint("gold_counts"), self.processing_time))

    def current_gold_counts(self) -> DataFrame:
        return current_counts(self.spark, self.gold_counts_path(), GOLD_PERSON_KEYS, ["victimID"])

    # -------------------------------------------------------------- runs
    def run(self) -> DataFrame:
        """Drain landed records into bronze, then bronze into silver; return silver.

        Meant for available-now runs; with ``processing_time`` start the stages
        with :meth:`run_bronze` and :meth:`run_silver` and keep their queries.
        """
        if self.processing_time is not None:
            raise ValueError("run() drains the stages; start continuous stages one by one")
        self.run_bronze()
        self.run_silver()
        return self.silver()

    def full_refresh(self) -> DataFrame:
        """Start over from the landed files: bronze and all that follows from it, with checkpoints and saved schema.

        Rejects, replays and running counts start over too when they are next
        run.  Dimension tables are not touched.  The switch to a new home comes
        first and is one step, so a refresh that is cut off goes on with the next
        run, in any session.  Old data is deleted if this run wrote it; what
        earlier sessions wrote stays in the old home, where nothing reads it.
        """
        old = [self._stage_path(table) for table in (self.bronze_table, self.silver_table, self.rejects_table)]
        old += [self.checkpoint(stage) for stage in ("bronze", "silver", "rejects", "gold_counts")]
        old += [self.gold_counts_path(), self.schema_location, f"{self.home()}/replayed"]
        self._state.change({"home": {"path": f"{self.warehouse.location}/stages-{uuid.uuid4().hex[:8]}"},
                            "replayed": None})
        for table in (self.bronze_table, self.silver_table, self.rejects_table):
            self.warehouse.drop_table(table)
        for path in old:
            if is_own_path(path) and path_exists(self.spark, path):
                delete_own_path(self.spark, path)
        return self.run()
