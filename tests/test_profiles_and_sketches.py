"""Jobs without reference SQL: checked against exact or brute-force answers."""

from __future__ import annotations

import duckdb
import pandas as pd

from paddock import jobs
from paddock.plans import laps
from paddock.schemas import RAW_TABLES

# Unicode White_Space code points, for the brute-force blank and padding test.
WHITE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {
    chr(c) for c in range(0x2000, 0x200B)
}


def test_distinct_drivers_approx_within_five_percent(spark, sf001):
    got = {r["year"]: r for r in jobs.distinct_drivers_approx(spark, sf001).collect()}
    exact = duckdb.sql(f"""
        WITH y AS (SELECT raceId, min(year) AS year FROM (SELECT DISTINCT raceId, year
                   FROM '{sf001}/races.parquet') GROUP BY raceId HAVING count(*) = 1)
        SELECT y.year, count(*), count(DISTINCT driverId), count(DISTINCT constructorId)
        FROM '{sf001}/results.parquet' r JOIN y ON r.raceId = y.raceId GROUP BY y.year
    """).fetchall()
    assert len(got) == len(exact)
    for year, entries, drivers, teams in exact:
        row = got[year]
        assert row["entries"] == entries
        assert abs(row["approx_drivers"] - drivers) <= 0.05 * drivers
        assert abs(row["approx_teams"] - teams) <= 0.05 * teams


def test_lap_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["year"]: r for r in jobs.lap_time_quantiles_approx(spark, sf001).collect()}
    laps = duckdb.sql(f"""
        WITH y AS (SELECT raceId, min(year) AS year FROM (SELECT DISTINCT raceId, year
                   FROM '{sf001}/races.parquet') GROUP BY raceId HAVING count(*) = 1)
        SELECT y.year, l.milliseconds FROM '{sf001}/lap_times.parquet' l JOIN y
        ON l.raceId = y.raceId WHERE l.milliseconds IS NOT NULL
    """).df()
    assert set(got) == set(laps["year"])
    for year, group in laps.groupby("year"):
        values = group["milliseconds"].sort_values().to_numpy()
        n = len(values)
        row = got[year]
        assert row["laps"] == n
        for value, q in ((row["median_ms"], 0.5), (row["p90_ms"], 0.9)):
            lo = values.searchsorted(value, "left")
            hi = values.searchsorted(value, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_missing_value_profile_brute_force(spark, odd_dir):
    got = {(r["table_name"], r["column_name"]): r
           for r in jobs.missing_value_profile(spark, odd_dir).collect()}
    for table in RAW_TABLES:
        pdf = pd.read_parquet(f"{odd_dir}/{table}.parquet")
        for column in pdf.columns:
            row = got[(table, column)]
            values = pdf[column]
            assert row["row_count"] == len(pdf)
            assert row["null_count"] == int(values.isna().sum())
            if values.dtype == object:
                text = [v for v in values if isinstance(v, str)]
                blank = [v for v in text if all(ch in WHITE for ch in v)]
                padded = [v for v in text if v not in blank and (v[0] in WHITE or v[-1] in WHITE)]
                assert row["marker_count"] == sum(v == "\\N" for v in text)
                assert row["blank_count"] == len(blank)
                assert row["padded_count"] == len(padded)
            else:
                assert row["marker_count"] == row["blank_count"] == row["padded_count"] == 0


def test_circuit_profile_quantiles_within_one_percent(spark, sf001):
    got = {r["circuit_id"]: r for r in jobs.circuit_lap_time_profile(spark, sf001).collect()}
    laps = duckdb.sql(f"""
        WITH one AS (SELECT raceId, any_value(circuitId) AS circuitId
                     FROM (SELECT DISTINCT * FROM '{sf001}/races.parquet')
                     GROUP BY raceId HAVING count(*) = 1)
        SELECT one.circuitId, l.raceId, l.milliseconds FROM '{sf001}/lap_times.parquet' l
        JOIN one ON l.raceId = one.raceId
        WHERE l.milliseconds IS NOT NULL AND one.circuitId IS NOT NULL
    """).df()
    assert set(got) == set(laps["circuitId"])
    for circuit, group in laps.groupby("circuitId"):
        values = group["milliseconds"].sort_values().to_numpy()
        n = len(values)
        row = got[circuit]
        assert (row["timed_laps"], row["races"], row["best_ms"]) == (
            n, group["raceId"].nunique(), values[0])
        for value, q in ((row["median_ms"], 0.5), (row["p90_ms"], 0.9)):
            lo = values.searchsorted(value, "left")
            hi = values.searchsorted(value, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _laps(spark, races: int, laps: int):
    """Made-up timing of two drivers: every tenth lap takes twice as long."""
    return spark.range(races * 2 * laps).selectExpr(
        f"id div {2 * laps} AS raceId", f"id div {laps} % 2 AS driverId", f"id % {laps} + 1 AS lap", "1L AS position",
        "'1:30.000' AS time", f"if(id % {laps} % 10 = 9, 180000, 90000 + id % {laps}) AS milliseconds",
    )


def test_partitions_follow_the_number_of_laps(spark, monkeypatch):
    monkeypatch.setattr(laps, "_LAPS_PER_TASK", 100)
    found = laps.lap_time_outliers_by_race(_laps(spark, 50, 20).union(_laps(spark, 1, 20)))
    assert found.rdd.getNumPartitions() == 21
    assert {tuple(r)[2:] for r in found.collect()} == {(20, 90010, 2, 180000)}
    assert found.count() == 100


def test_stop_losses_hold_the_stops_and_not_the_laps(spark):
    stops = spark.createDataFrame([(0, 0, 1, 10), (1, 1, 1, 9), (1, 1, 2, 20)], "raceId long, driverId long, stop long, lap long")
    races = spark.createDataFrame([(0, 7, 2020, 1), (1, 7, 2020, 2)], "raceId long, circuitId long, year long, round long")
    found = laps.pit_stop_loss_by_circuit(_laps(spark, 2, 20), stops, races)
    assert found._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") == 3
    # Laps 10 and 11 of the first stop, 9 and 10 of the second; the third has no lap after it.
    assert [tuple(r) for r in found.collect()] == [(7, 2, 89989.0, 89988, 89990)]


def test_lap_profile_does_not_sort_laps(spark):
    races = spark.createDataFrame([(i, i % 2, 2020, i) for i in range(5)], "raceId long, circuitId long, year long, round long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = laps.circuit_lap_time_profile(_laps(spark, 6, 20), races)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan
    assert rows == [(0, 120, 3, 90000, 90010, 90018), (1, 80, 2, 90000, 90010, 90018)]
