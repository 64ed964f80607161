"""Hand-computed cases for the cleaning, rounding and labelling expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import (
    SEASON_ERAS,
    full_name,
    is_missing,
    lap_time_ms,
    nullif_marker,
    parse_ymd_date,
    rate_pct,
    round_half_away,
    season_era,
    strict_double,
    strict_long,
)


def test_marker_becomes_null_only_when_exact(spark):
    df = spark.createDataFrame([("\\N",), (" \\N",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(nullif_marker("s")).collect()]
    assert got == [None, " \\N", "x", None]
    assert [r[0] for r in df.select(is_missing("s")).collect()] == [True, False, False, True]


def test_dates_are_lenient(spark):
    rows = [("1985-01-07",), ("1985-02-30",), ("\\N",), ("1985-1-7",), (" 1985-01-07 ",),
            ("2020",), ("2020-01-05 junk",), ("12345-01-01",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_ymd_date("s")).collect()]
    d = dt.date(1985, 1, 7)
    assert got == [d, None, None, d, d, None, None, None, None]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Al", "B"), ("Al", None)], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["Al B", None]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (41 / 40,), (None,), (float("nan"),)],
                               "x double")
    got = [r[0] for r in df.select(round_half_away("x", 1)).collect()]
    assert got[:4] == [0.3, -0.3, 1.0, None]
    assert got[4] != got[4]
    assert df.select(round_half_away(F.lit(41 / 40), 2)).first()[0] == 1.02


def test_rate_divides_before_multiplying(spark):
    df = spark.createDataFrame([(23, 80), (1, 0), (3, 2)], "a long, b long")
    assert [r[0] for r in df.select(rate_pct("a", "b")).collect()] == [28.7, None, 150.0]


def test_era_boundaries(spark):
    years = [1949, 1950, 1966, 1967, 2021, 2022, 2090, None]
    df = spark.createDataFrame([(y,) for y in years], "y long")
    got = [r[0] for r in df.select(season_era("y")).collect()]
    labels = [label for _, _, label in SEASON_ERAS]
    assert got == [None, labels[0], labels[0], labels[1], labels[6], labels[7], labels[7], None]
    assert "–" in labels[0]


def test_lap_time_parsing(spark):
    df = spark.createDataFrame([("1:23.456",), ("83.456",), ("",), (None,), ("1:2.345",)],
                               "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [83456, None, None, None, None]


def test_strict_cast_fails_on_junk(spark):
    df = spark.createDataFrame([("1",), ("\\N",), ("R",)], "s string")
    with pytest.raises(Exception):
        df.select(strict_long("s")).collect()
    ok = spark.createDataFrame([("1",), ("\\N",)], "s string")
    assert [r[0] for r in ok.select(strict_long("s")).collect()] == [1, None]


def test_strict_cast_fails_without_ansi_mode(spark):
    df = spark.createDataFrame([("1",), ("abc",)], "s string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            df.select(strict_long("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_strict_double_takes_decimal_numbers_only(spark):
    good = spark.createDataFrame([("1.5",), (" -2e3 ",), (".5",), ("\\N",), (None,)], "t string")
    assert [r[0] for r in good.select(strict_double("t")).collect()] == [1.5, -2000.0, 0.5, None, None]
    for text in ("1.5d", "0x1p3", "NaN", "Infinity", "", "1.5\n2"):
        with pytest.raises(Exception, match="not a valid double"):
            spark.createDataFrame([(text,)], "t string").select(strict_double("t")).collect()


def test_lap_times_have_any_number_of_minutes_and_nothing_after(spark):
    texts = ["1:23.456", "1:23.456\n", "1234567890:00.001", "9" * 30 + ":00.000", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lap_time_ms("t")).collect()
    assert [r[0] for r in rows] == [83456, None, 1234567890 * 60000 + 1, None, None, None]


def test_halves_are_rounded_up_to_the_largest_double_that_has_them(spark):
    value = 4.2e15 + 0.5
    assert spark.range(1).select(round_half_away(F.lit(value), 0)).first()[0] == 4.2e15 + 1
