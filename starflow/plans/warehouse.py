"""The warehouse: one catalog namespace whose tables live under one location.

Tables are files below the location, registered in the catalog with their
path.  The warehouse also lists its finished tables in its own folder
(:mod:`.table_list`), so that a later session can open it (:meth:`Warehouse.open`),
replace tables and drop them.  Each stored version of a table has a folder of
its own.  Dropping or replacing a table takes it off the list and out of the
catalog; its files are deleted only by the run that wrote them, as readers of
other sessions may still use them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import delete_own_path, is_own_path, new_work_root, path_exists
from .table_list import TableList


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def same_path(one: str | None, other: str) -> bool:
    """Whether two spellings name one place; a catalog may write ``file:/a`` for ``/a``."""
    plain = lambda path: re.sub(r"^file:/*", "/", path).rstrip("/")
    return one is not None and plain(one) == plain(other)


def _ddl(schema: StructType) -> str:
    """Column names and types; nullability is left out, as files don't keep it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A namespace (database) of stored tables at ``location``.

    ``fmt`` is the table format (Parquet by default; any format the session
    has a writer for works, such as ``delta`` where it is installed).
    """

    def __init__(self, spark: SparkSession, database: str, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.fmt = fmt
        self.listed = TableList(spark, self.location)

    # ------------------------------------------------------------------ #
    # Namespace
    # ------------------------------------------------------------------ #

    def create(self, comment: str | None = None, properties: dict[str, str] | None = None) -> "Warehouse":
        """``CREATE DATABASE IF NOT EXISTS`` with a comment, location and properties."""
        sql = f"CREATE DATABASE IF NOT EXISTS {self.database}"
        if comment:
            sql += f" COMMENT {_quote(comment)}"
        sql += f" LOCATION {_quote(self.location)}"
        if properties:
            props = ", ".join(f"{_quote(k)} = {_quote(str(v))}" for k, v in properties.items())
            sql += f" WITH DBPROPERTIES ({props})"
        self.spark.sql(sql)
        return self

    def open(self, **create_args) -> "Warehouse":
        """Make the tables that an earlier session finished here known to this session's catalog.

        Only catalog entries are made: nothing is loaded or written.  Tables
        whose writing didn't finish aren't on the list and stay unknown.
        Entries that already point to the listed files are left as they are, so
        opening again changes nothing.  Raises where no warehouse is stored.
        """
        if not self.listed.exists():
            raise FileNotFoundError(f"no warehouse is stored at {self.location}")
        self.create(**create_args)
        known = self.table_locations()
        for name, entry in self.listed.read().items():
            if same_path(known.get(name.lower()), entry["path"]):
                continue
            if name.lower() in known:
                self.spark.sql(f"DROP TABLE {self.qualified(name)}")
            self._register(name, entry)
        return self

    def _register(self, name: str, entry: dict) -> None:
        sql = f"CREATE TABLE {self.qualified(name)} ({entry['columns']}) USING {self.fmt}"
        if "parts" in entry:
            sql += " PARTITIONED BY (delivery)"
        if "buckets" in entry:
            column, number = entry["buckets"]
            sql += f" CLUSTERED BY ({column}) SORTED BY ({column}) INTO {number} BUCKETS"
        if entry.get("comment"):
            sql += f" COMMENT {_quote(entry['comment'])}"
        self.spark.sql(sql + f" LOCATION {_quote(entry['path'])}")
        for number, path in entry.get("parts", {}).items():
            self._register_part(name, number, path)

    def _register_part(self, name: str, number: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD PARTITION (delivery = {number}) LOCATION {_quote(path)}")

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.database)

    def use(self) -> None:
        """Make this namespace current, so unqualified names resolve in it."""
        self.spark.catalog.setCurrentDatabase(self.database)

    def properties(self) -> dict[str, str]:
        """Comment, location and properties as reported by ``DESCRIBE DATABASE EXTENDED``."""
        rows = self.spark.sql(f"DESCRIBE DATABASE EXTENDED {self.database}").collect()
        return {r[0]: r[1] for r in rows}

    def drop(self) -> None:
        """Drop the namespace with its tables and their files; no error when it is gone.

        Only files that this run wrote are deleted; others are no longer listed.
        """
        if self.listed.read():
            self.listed.change({name: None for name in self.listed.read()})
        if not self.exists():
            return
        locations = list(self.table_locations().values())
        db_location = self.properties().get("Location", self.location)
        if self.spark.catalog.currentDatabase() == self.database:
            self.spark.catalog.setCurrentDatabase("default")
        if not is_own_path(db_location):  # some catalogs delete the folder with the namespace
            self.spark.sql(f"ALTER DATABASE {self.database} SET LOCATION {_quote(new_work_root(self.spark, 'dropped'))}")
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
        for path in [*locations, db_location]:
            if is_own_path(path) and path_exists(self.spark, path):
                delete_own_path(self.spark, path)

    # ------------------------------------------------------------------ #
    # Tables
    # ------------------------------------------------------------------ #

    def _buckets(self, buckets: int | None) -> int:
        """Bucket count: as given, else the session's shuffle partition count."""
        return buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _writer(self, df: DataFrame, path: str, bucket_by: str | None, buckets: int | None) -> DataFrameWriter:
        """A writer of a new table at ``path``.

        Rows are dealt out by bucket first, so each bucket becomes one file; else
        every task would write a file for each bucket.
        """
        if not bucket_by:
            return df.write.format(self.fmt).mode("errorifexists").option("path", path)
        number = self._buckets(buckets)
        return (df.repartition(number, bucket_by).write.format(self.fmt).mode("errorifexists").option("path", path)
                .bucketBy(number, bucket_by).sortBy(bucket_by))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_path(self, name: str) -> str:
        return f"{self.location}/{name.lower()}"

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str, refresh: bool = False) -> DataFrame:
        """The stored table.  ``refresh`` re-lists its files first: needed for
        tables that streams (possibly of other sessions) append to, since a
        session keeps the file list it saw when it first read the table."""
        if refresh:
            self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def _details(self, field: str, pattern: str = "*") -> dict[str, str]:
        """A field of each stored table's catalog entry (name in lower case), from one catalog call."""
        rows = self.spark.sql(f"SHOW TABLE EXTENDED IN `{self.database}` LIKE {_quote(pattern)}") \
            .filter(~F.col("isTemporary")).select("tableName", "information").collect()
        found = {}
        for name, information in rows:
            for line in information.splitlines():
                if line.startswith(f"{field}:"):
                    found[name.lower()] = line.split(":", 1)[1].strip()
        return found

    def table_locations(self, pattern: str = "*") -> dict[str, str]:
        """Storage location of each stored table (name in lower case)."""
        return self._details("Location", pattern)

    def table_location(self, name: str) -> str | None:
        return self.table_locations(name.lower()).get(name.lower())

    def snapshot_if_absent(self, name: str, source: DataFrame, comment: str | None = None,
                           path: str | None = None, bucket_by: str | None = None,
                           buckets: int | None = None) -> bool:
        """Copy ``source`` into table ``name`` at ``path`` unless the table exists.

        Returns True when rows were written.  If the table is not in the catalog
        but a finished copy already sits at ``path`` (a new session), it is
        registered again rather than rewritten.  Files without Spark's success
        marker are an unfinished copy: they are left alone and this raises.
        """
        if self.has_table(name):
            return False
        listed = self.listed.read().get(name.lower())
        if listed:
            self._register(name, listed)
            return False
        path = path or self.table_path(name)
        if path_exists(self.spark, path):
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                raise FileExistsError(f"{path} holds an unfinished copy of {name}; remove it or name another path")
            sql = f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} USING {self.fmt}"
            if comment:
                sql += f" COMMENT {_quote(comment)}"
            self.spark.sql(sql + f" LOCATION {_quote(path)}")
            return False
        self._writer(source, path, bucket_by, buckets).saveAsTable(self.qualified(name))
        if comment:
            self.set_comment(name, comment)
        self._list(name, path, bucket_by, buckets, comment)
        return True

    def _list(self, name: str, path: str, bucket_by: str | None = None, buckets: int | None = None,
              comment: str | None = None) -> None:
        entry = {"path": path, "columns": _ddl(self.table(name).schema)}
        if bucket_by:
            entry["buckets"] = [bucket_by, self._buckets(buckets)]
        if comment:
            entry["comment"] = comment
        self.listed.change({name.lower(): entry})

    def set_comment(self, name: str, comment: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('comment' = {_quote(comment)})")

    def comment(self, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}") \
            .filter(F.col("col_name") == "Comment").collect()
        return rows[0][1] if rows else None

    def create_table_as(self, name: str, df: DataFrame) -> None:
        """Materialise ``df`` as a new table; raises when the table already exists."""
        if self.has_table(name):
            raise ValueError(f"table {self.qualified(name)} already exists")
        self.overwrite(name, df)

    def overwrite(self, name: str, df: DataFrame, bucket_by: str | None = None,
                  buckets: int | None = None) -> None:
        """Replace the table's contents with ``df`` (creating the table if needed), which may read the table itself.

        The rows are written beside the old files before the catalog names
        them, so a run that fails leaves the old table whole.  With
        ``bucket_by`` the files are hash-bucketed on that key, so later joins on
        it with tables bucketed the same way need no shuffle.
        """
        version = uuid.uuid4().hex[:8]
        path, staged = f"{self.table_path(name)}-{version}", f"{name}_{version}"
        self._writer(df, path, bucket_by, buckets).saveAsTable(self.qualified(staged))
        self.drop_table(name, listed=False)
        self.spark.sql(f"ALTER TABLE {self.qualified(staged)} RENAME TO {self.qualified(name)}")
        self._list(name, path, bucket_by, buckets)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table by ``df``, which may read the table itself."""
        self.overwrite(name, df)

    def deliver(self, number: int, rows: dict[str, DataFrame]) -> None:
        """Add ``rows`` to tables kept by delivery, all together.

        Each table has a partition column ``delivery``, whose parts have
        folders of their own, so earlier deliveries' files stay as they are.
        The tables show the new parts once all are written.  After a failure,
        the same call starts over; a delivery that is already there raises.
        """
        listed, changed = self.listed.read(), {}
        for name, df in rows.items():
            entry = listed.get(name.lower()) or {"path": self.table_path(name), "parts": {},
                                         "columns": f"{_ddl(df.schema)}, delivery int"}
            if str(number) in entry["parts"]:
                raise ValueError(f"delivery {number} of {self.qualified(name)} is already stored")
            part = f"{entry['path']}/{number}-{uuid.uuid4().hex[:8]}"
            df.write.format(self.fmt).save(part)
            changed[name.lower()] = {**entry, "parts": {**entry["parts"], str(number): part}}
        self.listed.change(changed)
        for name, entry in changed.items():
            if self.has_table(name):
                self._register_part(name, str(number), entry["parts"][str(number)])
            else:
                self._register(name, entry)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.format(self.fmt).mode("append").option("path", self.table_path(name)) \
            .saveAsTable(self.qualified(name))

    def declare(self, name: str, ddl: str, comment: str | None = None,
                bucket_by: str | None = None, buckets: int | None = None) -> None:
        """Create an empty table with typed columns, if it does not exist."""
        sql = f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING {self.fmt}"
        if bucket_by:
            n = self._buckets(buckets)
            sql += f" CLUSTERED BY ({bucket_by}) SORTED BY ({bucket_by}) INTO {n} BUCKETS"
        if comment:
            sql += f" COMMENT {_quote(comment)}"
        self.spark.sql(sql + f" LOCATION {_quote(self.table_path(name))}")

    def insert(self, name: str, df: DataFrame, overwrite: bool = False) -> None:
        """Insert ``df`` into a declared table, matching columns by name.

        Overwriting a table that an earlier session wrote makes a new version of it.
        """
        rows, bucketed = df.select(*self.table(name).columns), self._bucketing(name)
        if overwrite and not is_own_path(self.table_location(name) or ""):
            typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.table(name).schema.fields]
            return self.overwrite(name, rows.select(*typed), *bucketed)
        rows.write.insertInto(self.qualified(name), overwrite=overwrite)
        self._list(name, self.table_location(name), *bucketed)

    def _bucketing(self, name: str) -> tuple[str | None, int | None]:
        """The column a table is bucketed by and its number of buckets."""
        found = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()}
        column = found.get("Bucket Columns", "").strip("[]`")
        return (column, int(found["Num Buckets"])) if column else (None, None)

    def drop_table(self, name: str, listed: bool = True) -> None:
        """Drop a table; no error when it does not exist.

        Its files go too if this run wrote them.  Otherwise they stay, no longer
        listed, and the name is free for a new table all the same.
        """
        if listed and name.lower() in self.listed.read():
            self.listed.change({name.lower(): None})
        if not self.has_table(name):
            return
        location = self.table_location(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        if location and is_own_path(location) and path_exists(self.spark, location):
            delete_own_path(self.spark, location)

    # ------------------------------------------------------------------ #
    # Inspection
    # ------------------------------------------------------------------ #

    def table_names(self) -> list[str]:
        return [r[0] for r in self.tables().select("table_name").collect()]

    def tables(self) -> DataFrame:
        """Stored tables of the namespace (temporary views excluded)."""
        return (self.spark.sql(f"SHOW TABLES IN {self.database}")
                .filter(~F.col("isTemporary"))
                .select(F.col("namespace"), F.lower("tableName").alias("table_name"),
                        F.col("isTemporary").alias("is_temporary")))

    def describe(self, name: str) -> DataFrame:
        """Columns of a stored table in order: position, name as spelled, lower-case type."""
        fields = self.table(name).schema.fields
        rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, start=1)]
        return self.spark.createDataFrame(rows, "position INT, col_name STRING, data_type STRING")

    def row_counts(self) -> DataFrame:
        """One row per stored table with its row count."""
        from functools import reduce
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("table_name"), "rows") for n in self.table_names()]
        if not parts:
            return self.spark.createDataFrame([], "table_name STRING, rows BIGINT")
        return reduce(DataFrame.unionByName, parts)


def namespaces(spark: SparkSession) -> DataFrame:
    """Namespaces in the catalog other than ``default``."""
    return (spark.sql("SHOW DATABASES")
            .select(F.col("namespace").alias("database"))
            .filter(F.col("database") != "default"))


def fresh_warehouse(spark: SparkSession, database: str, location: str, **create_args) -> Warehouse:
    """An empty namespace whose tables are stored at ``location``.

    A namespace left by an earlier run, of this process or of one that gave it
    the same comment, is taken over: its tables leave the catalog, and their
    files stay for results that still read them.  One made by anybody else, or
    one with tables whose files would go too, is left alone and raises.
    """
    wh = Warehouse(spark, database, location)
    if not wh.exists():
        return wh.create(**create_args)
    known, comment = wh.properties(), create_args.get("comment")
    if not is_own_path(known.get("Location", "")) and (not comment or known.get("Comment") != comment):
        raise RuntimeError(f"namespace {database} exists and was not created by this job")
    kinds = wh._details("Type")
    if set(kinds.values()) - {"EXTERNAL"}:
        raise RuntimeError(f"namespace {database} holds tables that can't be dropped without their files")
    for name in kinds:
        spark.sql(f"DROP TABLE {wh.qualified(name)}")
    spark.sql(f"ALTER DATABASE {database} SET LOCATION {_quote(wh.location)}")
    return wh
