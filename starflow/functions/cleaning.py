"""Column functions that turn landed text into typed values.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation; none raises on bad input (``try_cast`` and
``try_to_date`` yield null instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two missing-value markers of the landed area files, matched exactly.
NULL_MARKERS = ("-", "NA")

# The twelve full English month names, January first.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_markers(c: Column | str, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Trimmed text, with empty text and any of ``markers`` turned into null."""
    trimmed = F.trim(_col(c))
    return F.when((trimmed == "") | trimmed.isin(*markers), F.lit(None)).otherwise(trimmed)


def typed(c: Column | str, data_type: str, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Landed text as ``data_type``: markers and unparsable text become null, never 0.

    Whole-number types accept only integer text; decimals accept plain decimal
    text (no exponent, no thousands separators).
    """
    clean = without_markers(c, markers)
    if data_type in ("int", "bigint", "smallint", "tinyint"):
        return F.when(clean.rlike(_INTEGER_TEXT), clean.try_cast(data_type))
    return F.when(clean.rlike(_DECIMAL_TEXT), clean.try_cast(data_type))


def integer_text(c: Column | str, data_type: str = "bigint") -> Column:
    """Trimmed text of an optional sign and decimal digits as an integer, else null.

    Values outside the type's range are null too (``try_cast``).
    """
    trimmed = F.trim(_col(c), F.lit(" \t\n\r\f\v"))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast(data_type))


def cast_bigint(c: Column | str) -> Column:
    """A text key as a 64-bit integer, null when it is not the text of one."""
    return integer_text(c, "bigint")


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is an integer or a plain decimal."""
    return F.trim(_col(c)).rlike(_DECIMAL_TEXT)


def month_number(month: Column | str) -> Column:
    """1 to 12 for a full English month name (any case, trimmed), else null."""
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.element_at(F.create_map(*pairs), F.lower(F.trim(_col(month))))


def date_from_parts(month: Column | str, day: Column | str, year: Column | str) -> Column:
    """A calendar date from month-name, day and year text.

    Null when the month is not a full month name, a part is not an integer or
    the date does not exist (February 30).
    """
    m = month_number(month)
    d = integer_text(day, "int")
    y = integer_text(year, "int")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    valid = m.isNotNull() & d.isNotNull() & y.isNotNull() & y.between(1, 9999)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def normalised_text(c: Column | str) -> Column:
    """Trimmed, lower-case text for grouping labels that differ only in case or spaces."""
    return F.lower(F.trim(_col(c)))
