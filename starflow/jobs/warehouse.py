"""Warehouse jobs: catalog management and stored loads over the incident tables.

Each job takes ``(spark, tables_dir)``, works in a namespace of its own under a
new folder below the session's checkpoint root, and returns the stored result
read back through the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import build, cold_path, facts
from ..plans.warehouse import Warehouse, fresh_warehouse, namespaces
from ..session import new_work_root
from ..tables import read_table
from .batch import JOIN_PERSON_LOCATION_SQL, WIDE_FACT_TABLE_SQL
from .sql_parts import AREA_TYPED_SQL, DATE_SQL, KEYED_SQL, integer_sql

DATABASE = "incidents"
SCRATCH_DATABASE = "incidents_scratch"
DATABASE_COMMENT = "Incident warehouse: persons, places, incident facts and area statistics"
DATABASE_PROPERTIES = {"contains_pii": "true", "purpose": "incident analytics"}


def open_warehouse(spark: SparkSession, database: str = DATABASE, purpose: str = "warehouse") -> Warehouse:
    """A fresh namespace with comment and a contains-PII property, in a new folder."""
    root = new_work_root(spark, purpose)
    return fresh_warehouse(spark, database, f"{root}/{database}",
                           comment=DATABASE_COMMENT, properties=DATABASE_PROPERTIES)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def create_table_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the person-place join as new table Fact_summary1; a second creation fails."""
    wh = open_warehouse(spark, purpose="create-table-as")
    summary = facts.summary_one(_read(spark, tables_dir, "victim"), _read(spark, tables_dir, "location"))
    wh.create_table_as("Fact_summary1", summary)
    try:
        wh.create_table_as("Fact_summary1", summary)
    except ValueError:
        pass
    else:
        raise AssertionError("a second creation of Fact_summary1 must fail")
    return wh.table("Fact_summary1")


def snapshot_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy victim into a table at a given path with a comment; a second call changes nothing."""
    wh = open_warehouse(spark, purpose="snapshot")
    path = f"{wh.location}/snapshots/victim"
    source = _read(spark, tables_dir, "victim")
    wh.snapshot_if_absent("victim", source, comment="Person dimension", path=path)
    # The source changes (every name upper-cased); the existing snapshot must not.
    changed_source = source.withColumn("name", F.upper("name"))
    wh.snapshot_if_absent("victim", changed_source, comment="changed comment", path=path)
    return wh.table("victim")


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the incident facts table (holding older rows) with a fresh keyed load, twice."""
    wh = open_warehouse(spark, purpose="overwrite")
    fresh = facts.incident_facts(_read(spark, tables_dir, "cause_lines"))
    older = fresh.select((F.col("incident_ID") + 1_000_000).alias("incident_ID"),
                         F.lit("older").alias("law_enforcement_agency"),
                         F.lit("older").alias("cause"), F.lit("older").alias("armed"))
    wh.overwrite("incident_facts", older)
    wh.overwrite("incident_facts", fresh)
    wh.overwrite("incident_facts", fresh)
    return wh.table("incident_facts")


def date_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key the landed dates and store them as the date dimension table."""
    wh = open_warehouse(spark, purpose="date-dimension")
    wh.overwrite("date", facts.date_dimension(_read(spark, tables_dir, "date_lines")))
    return wh.table("date")


def build_wide_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare, key and load the five base tables, check them, then store the wide fact."""
    wh = open_warehouse(spark, purpose="fact-build")
    names = ("victim", "location", "cause_lines", "area_lines", "date_lines")
    return build.store_wide_fact(wh, *[_read(spark, tables_dir, t) for t in names])


def stored_incidents(wh: Warehouse) -> DataFrame:
    """One row per incident number found in all four stored dimensions."""
    areas = wh.table("population_facts").select(F.col("population_ID").alias("incident_ID"), "poverty_rate")
    places = wh.table("location").select(F.col("location_id").alias("incident_ID"), "city", "state")
    persons = wh.table("victim").select(F.col("victim_id").alias("incident_ID"), "name")
    facts_ = wh.table("incident_facts").select("incident_ID", "cause", "armed")
    return persons.join(places, "incident_ID").join(facts_, "incident_ID").join(areas, "incident_ID")


def reopen_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dimensions, end the session as far as the catalog goes, and read them from the warehouse reopened."""
    loaded = open_warehouse(spark, purpose="reopen")
    cold_path.load_dimensions_from_lines(loaded, *[_read(spark, tables_dir, t) for t in (
        "victim", "location", "cause_lines", "area_lines")])
    for name in loaded.table_names():  # external tables: the catalog forgets them, the files stay
        spark.sql(f"DROP TABLE {loaded.qualified(name)}")
    return stored_incidents(Warehouse(spark, DATABASE, loaded.location).open())


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the stored wide fact table."""
    build_wide_fact(spark, tables_dir)
    return Warehouse(spark, DATABASE, "").describe(build.WIDE_FACT_TABLE)


def create_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the warehouse namespace with a comment, location and a contains-PII property.

    Creating it again changes nothing.  Returns the namespace's name, comment
    and properties as reported by the catalog (the location and owner depend on
    where and by whom it runs, so they are left out), with the number of person
    rows copied into it to show it takes tables.
    """
    wh = open_warehouse(spark, purpose="create-database")
    wh.create(comment="ignored: the namespace exists", properties={"purpose": "ignored"})
    wh.overwrite("victim", _read(spark, tables_dir, "victim"))
    info = {k: v for k, v in wh.properties().items()}
    rows = [("Namespace Name", info.get("Namespace Name")), ("Comment", info.get("Comment")),
            ("Properties", info.get("Properties"))]
    described = spark.createDataFrame(rows, "info_name STRING, info_value STRING")
    copied = wh.table("victim").agg(F.count(F.lit(1)).cast("string").alias("info_value")) \
        .select(F.lit("victim rows").alias("info_name"), "info_value")
    return described.unionByName(copied)


def declare_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the person table with typed, nullable columns, then insert the person rows.

    The declared key is BIGINT; text columns are STRING so that values over 50
    characters are kept (``check_constraints`` reports them).  Columns are
    matched by name on insert.
    """
    wh = open_warehouse(spark, purpose="declare")
    key, ddl = build.BASE_TABLES["victim"]
    wh.declare("victim", ddl, comment="Person dimension")
    wh.insert("victim", _read(spark, tables_dir, "victim").withColumnRenamed("victim_id", key))
    return wh.table("victim")


def drop_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create two namespaces holding a person table, drop one twice, list what is left."""
    victim = _read(spark, tables_dir, "victim")
    keep = open_warehouse(spark, DATABASE, purpose="drop-database")
    scratch = open_warehouse(spark, SCRATCH_DATABASE, purpose="drop-database")
    keep.overwrite("victim", victim)
    scratch.overwrite("victim", victim)
    scratch.drop()
    scratch.drop()
    return namespaces(spark)


# --------------------------------------------------------------------------- #
# What the stored results hold, stated over the input tables (DuckDB dialect)
# --------------------------------------------------------------------------- #

CREATE_TABLE_AS_SQL = JOIN_PERSON_LOCATION_SQL

SNAPSHOT_IF_ABSENT_SQL = "SELECT * FROM victim"

OVERWRITE_TABLE_SQL = f"""
SELECT n AS incident_ID, law_enforcement_agency, cause, armed FROM ({KEYED_SQL.format(table='cause_lines')})
"""

DATE_DIMENSION_LOAD_SQL = f"""
SELECT n AS date_ID, month AS Month, {integer_sql('day', 'INTEGER')} AS Day,
       {integer_sql('year', 'INTEGER')} AS Year, {DATE_SQL} AS incident_date
FROM ({KEYED_SQL.format(table='date_lines')})
"""

BUILD_WIDE_FACT_SQL = WIDE_FACT_TABLE_SQL

REOPEN_WAREHOUSE_SQL = f"""
SELECT v.victim_id AS incident_ID, v.name, l.city, l.state, c.cause, c.armed, a.poverty_rate
FROM victim v JOIN location l ON l.location_id = v.victim_id
JOIN ({KEYED_SQL.format(table='cause_lines')}) c ON c.n = v.victim_id
JOIN (SELECT n, {AREA_TYPED_SQL} FROM ({KEYED_SQL.format(table='area_lines')})) a ON a.n = v.victim_id
"""

DESCRIBE_TABLE_SQL = """
SELECT CAST(position AS INTEGER) AS position, col_name, data_type FROM (VALUES
  (1, 'incident_ID', 'bigint'), (2, 'name', 'string'), (3, 'age', 'string'), (4, 'race', 'string'),
  (5, 'city', 'string'), (6, 'state', 'string'), (7, 'law_enforcement_agency', 'string'),
  (8, 'cause', 'string'), (9, 'armed', 'string'), (10, 'share_white', 'double'),
  (11, 'share_black', 'double'), (12, 'share_hispanic', 'double'), (13, 'poverty_rate', 'double'),
  (14, 'unemployment_rate', 'double'), (15, 'college_degree_rate', 'double'), (16, 'Month', 'string'),
  (17, 'Year', 'int'), (18, 'Day', 'int')) t(position, col_name, data_type)
"""

DROP_DATABASE_SQL = "SELECT 'incidents' AS database"

CREATE_DATABASE_SQL = """
SELECT * FROM (VALUES ('Namespace Name', 'incidents'),
  ('Comment', 'Incident warehouse: persons, places, incident facts and area statistics'),
  ('Properties', '((contains_pii,true), (purpose,incident analytics))')) t(info_name, info_value)
UNION ALL SELECT 'victim rows', CAST(count(*) AS VARCHAR) FROM victim
"""

DECLARE_TABLE_SQL = "SELECT victim_id AS victim_ID, name, age, gender, race FROM victim"
