"""The incident warehouse's input tables: names, column lists and readers.

Input tables are Parquet files named ``<table>.parquet`` in one folder.  Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Text columns of the person and place tables (all but the key).
VICTIM_COLUMNS = ["victim_id", "name", "age", "gender", "race"]
LOCATION_COLUMNS = ["location_id", "street_address", "city", "state", "latitude", "longitude"]

# Columns of the three keyless landed line tables after (src_file, line_no).
CAUSE_COLUMNS = ["law_enforcement_agency", "cause", "armed"]
AREA_COLUMNS = [
    "population_size", "share_white", "share_black", "share_hispanic",
    "median_personal_income", "median_household_income", "poverty_rate",
    "unemployment_rate", "college_degree_rate",
]
DATE_COLUMNS = ["month", "day", "year"]

# Types the area values take once cleaned: whole numbers and decimals.
AREA_TYPES = {
    "population_size": "int",
    "share_white": "double",
    "share_black": "double",
    "share_hispanic": "double",
    "median_personal_income": "int",
    "median_household_income": "int",
    "poverty_rate": "double",
    "unemployment_rate": "double",
    "college_degree_rate": "double",
}

# The landed incident report record, as declared for the stream.
FEED_RECORD_DDL = (
    "Incident_ID BIGINT, law_enforcement_agency STRING, cause STRING, armed STRING, "
    "location_ID BIGINT, street_address STRING, city STRING, state STRING, "
    "victim_ID STRING, name STRING, age STRING, gender STRING, race STRING, "
    "population_facts_ID BIGINT"
)
FEED_DDL = FEED_RECORD_DDL + ", landed_file STRING, landed_at TIMESTAMP"
FEED_RECORD_COLUMNS = [part.strip().split(" ")[0] for part in FEED_RECORD_DDL.split(",")]
FEED_COLUMNS = FEED_RECORD_COLUMNS + ["landed_file", "landed_at"]

# First incident number; the n-th landed line (n from 1) describes incident 29 + n.
FIRST_INCIDENT = 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
