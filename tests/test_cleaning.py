"""Typed values, markers, integer keys and calendar dates from text."""

from __future__ import annotations

import datetime as dt

from starflow.functions.cleaning import (cast_bigint, date_from_parts, is_number_text, month_number,
                                         typed)


def test_markers_and_bad_numbers_become_null_never_zero(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("-",), ("NA",), ("",), ("  ",), ("na",), ("1,000",),
                                ("7",), (None,), ("1e3",), (".5",)], "v string")
    got = [r[0] for r in df.select(typed("v", "double")).collect()]
    assert got == [12.5, None, None, None, None, None, None, 7.0, None, None, 0.5]
    ints = [r[0] for r in df.select(typed("v", "int")).collect()]
    assert ints == [None, None, None, None, None, None, None, 7, None, None, None]


def test_cast_bigint_accepts_only_integer_text(spark):
    df = spark.createDataFrame([(" 42 ",), ("V-42",), ("unknown",), (None,), ("",), ("+7",),
                                ("-3",), ("99999999999999999999",), ("4.0",)], "v string")
    got = [r[0] for r in df.select(cast_bigint("v")).collect()]
    assert got == [42, None, None, None, None, 7, -3, None, None]


def test_month_names_any_case_only_full_names(spark):
    df = spark.createDataFrame([(" march ",), ("MAY",), ("Sept",), ("Mrach",), (None,), ("december",)], "m string")
    assert [r[0] for r in df.select(month_number("m")).collect()] == [3, 5, None, None, None, 12]


def test_dates_that_do_not_exist_are_null(spark):
    df = spark.createDataFrame([("February", "30", "2015"), ("April", "31", "2015"), (" june ", " 5 ", "2015"),
                                ("Jnue", "5", "2015"), ("May", "x", "2015"), ("May", "5", None),
                                ("February", "29", "2016")], "m string, d string, y string")
    got = [r[0] for r in df.select(date_from_parts("m", "d", "y")).collect()]
    assert got == [None, None, dt.date(2015, 6, 5), None, None, None, dt.date(2016, 2, 29)]


def test_number_text(spark):
    df = spark.createDataFrame([("1",), (" 2.5 ",), ("-",), ("abc",), ("",)], "v string")
    assert [r[0] for r in df.select(is_number_text("v")).collect()] == [True, True, False, False, False]
