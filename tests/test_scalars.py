"""Scalar functions: order date parsing, calendar parts, day counts, state keys and income."""

from __future__ import annotations

import datetime as dt

from segmint.functions import scalars


def _map(spark, fn, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_order_date(spark):
    # made-up malformed texts of the kinds the loads deliver
    texts = ["2018-02-28 10:00:00", "2018-02-28", "2018-02-30 10:00:00", "2018-02-28 10:00:60",
             "2016-06-01T25:61:00", "2019-13-45", "31/12/2017", "N/A", "", "tomorrow",
             " 2018-02-28", "2018-2-28", "2020-02-29 23:59:59", "2018-02-28 24:00:00", "abcdefghijklmnopqrs", None]
    got = _map(spark, scalars.parse_order_date, "v string", texts)
    assert got[0] == dt.datetime(2018, 2, 28, 10, 0, 0)
    assert got[1] == dt.datetime(2018, 2, 28)
    assert got[12] == dt.datetime(2020, 2, 29, 23, 59, 59)
    assert all(v is None for i, v in enumerate(got) if i not in (0, 1, 12))


def test_calendar_parts_use_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 1),), (dt.datetime(2018, 12, 31),), (dt.datetime(2014, 12, 31),)],
                               "t timestamp_ntz")
    parts = scalars.calendar_columns("t")
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert [(r.year, r.week) for r in rows] == [(2016, 53), (2018, 1), (2014, 1)]
    assert [r.month for r in rows] == ["Jan", "Dec", "Dec"]
    assert [r.quarter for r in rows] == [1, 4, 4]


def test_whole_days_floor(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 1, 23, 0), dt.datetime(2016, 1, 2, 1, 0)),
                                (dt.datetime(2016, 1, 1, 12, 0), dt.datetime(2016, 1, 3, 11, 59)),
                                (dt.datetime(2016, 1, 1, 12, 0), dt.datetime(2016, 1, 3, 12, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(scalars.whole_days_between("a", "b")).collect()] == [0, 1, 2]


def test_normalize_state(spark):
    got = _map(spark, scalars.normalize_state, "v string",
               [" N.Y. ", "ÅL", "x-w", "ZZ_9", "  aq ", "Province of AQ", "", None])
    assert got == ["ny", "ål", "xw", "zz_9", "aq", "provinceofaq", "", None]


def test_extract_income(spark):
    got = _map(spark, scalars.extract_income, "v string",
               ["Under $35K", "$100K-$125K", "$200K+", "unknown", "", None, "99999999999"])
    assert got == [35, 100, 200, None, None, None, None]


def test_utc_date(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(scalars.utc_date("t")).first()[0] == dt.date(2020, 1, 1)


def test_a_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2019-01-01\n",), ("2019-01-01 10:00:00\n",), ("2019-01-01",)], "t string")
    assert [r[0] is None for r in rows.select(scalars.parse_order_date("t")).collect()] == [True, True, False]
