"""SQL fragments (DuckDB dialect) shared by the SQL statements that state the jobs' results.

They restate, in plain SQL, the library's load-order keys, typed area values,
calendar dates and the wide fact, so each job's statement can be read on its own.
"""

from __future__ import annotations

from ..tables import AREA_TYPES

# The n-th line in load order (file path, then line number) is incident 29 + n.
KEYED_SQL = """
  SELECT *, 29 + row_number() OVER (ORDER BY src_file, line_no) AS n FROM {table}
"""


def typed_sql(col: str, sql_type: str) -> str:
    """Trimmed text as a number when it is integer (or decimal) text, else null."""
    pattern = "[+-]?[0-9]+" if sql_type == "INTEGER" else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
    return (f"CASE WHEN regexp_full_match(trim({col}), '{pattern}') "
            f"THEN TRY_CAST(trim({col}) AS {sql_type}) END")


def integer_sql(col: str, sql_type: str = "BIGINT") -> str:
    """Trimmed integer text as an integer, else null."""
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({col}) AS {sql_type}) END")


AREA_TYPED_SQL = ",\n  ".join(
    f"{typed_sql(c, 'INTEGER' if t == 'int' else 'DOUBLE')} AS {c}" for c, t in AREA_TYPES.items())

MONTH_SQL = ("CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 "
             "WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 "
             "WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 "
             "WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END")

DATE_SQL = (f"TRY_CAST(printf('%04d-%02d-%02d', {integer_sql('year', 'INTEGER')}, {MONTH_SQL}, "
            f"{integer_sql('day', 'INTEGER')}) AS DATE)")

WIDE_FACT_SQL = f"""
WITH c AS ({KEYED_SQL.format(table='cause_lines')}),
a AS (SELECT n, {AREA_TYPED_SQL} FROM ({KEYED_SQL.format(table='area_lines')})),
d AS ({KEYED_SQL.format(table='date_lines')})
SELECT v.victim_id AS incident_ID, v.name, v.age, v.race, l.city, l.state,
       c.law_enforcement_agency, c.cause, c.armed,
       a.share_white, a.share_black, a.share_hispanic, a.poverty_rate,
       a.unemployment_rate, a.college_degree_rate,
       d.month AS Month, {integer_sql('d.year', 'INTEGER')} AS Year, {integer_sql('d.day', 'INTEGER')} AS Day
FROM victim v JOIN location l ON v.victim_id = l.location_id
JOIN c ON c.n = v.victim_id JOIN a ON a.n = v.victim_id JOIN d ON d.n = v.victim_id
"""
