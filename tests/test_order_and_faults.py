"""Row order of the sorted listings, and audits on small tables with seeded faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.jobs import dim_drivers
from paddock.plans.audits import date_parse_failures, standings_rank_check
from paddock.plans.building_blocks import sort_ascending, sort_descending
from paddock.plans.marts import FCT_RACE_RESULTS_COLUMNS


def test_results_come_in_season_round_and_finishing_order(spark):
    rows = [
        (1, 2001, 1, 2), (2, 2000, 2, 1), (3, 2000, 1, 2), (4, 2000, 1, None), (5, 2000, 1, 1),
        (6, None, 1, 1),
    ]
    results = spark.createDataFrame(
        rows, "result_id bigint, season_year bigint, race_round bigint, finish_position bigint"
    )
    # Every other column of the listing is there, without a value.
    wide = results.select(
        *results.columns,
        *[F.lit(None).cast("string").alias(c) for c in FCT_RACE_RESULTS_COLUMNS if c not in results.columns],
    ).repartition(3)
    got = [
        (r["season_year"], r["race_round"], r["finish_position"]) for r in sort_ascending(wide).collect()
    ]
    assert got == [
        (None, 1, 1), (2000, 1, None), (2000, 1, 1), (2000, 1, 2), (2000, 2, 1), (2001, 1, 2)
    ]


def test_drivers_come_by_wins_then_podiums_descending(spark, sf0001):
    rows = sort_descending(dim_drivers(spark, sf0001)).collect()
    wins = [(r["total_wins"], r["total_podiums"]) for r in rows]
    assert len(set(wins)) > 1
    assert wins == sorted(wins, reverse=True)


def test_a_position_against_the_points_order_is_found(spark):
    # Made-up standings: in race 1 driver 12 leads with fewer points; race 2 has two seconds.
    rows = [
        (1, 1, 11, 20.0, 2), (2, 1, 12, 10.0, 1), (3, 1, 13, 5.0, 3),
        (4, 2, 11, 30.0, 1), (5, 2, 12, 20.0, 2), (6, 2, 13, 20.0, 2), (7, 3, 11, None, 1),
    ]
    standings = spark.createDataFrame(
        rows, "driverStandingsId bigint, raceId bigint, driverId bigint, points double, position bigint"
    )
    got = {r["standing_id"]: (r["out_ranked"], r["same_position"]) for r in standings_rank_check(standings).collect()}
    assert got == {1: (1, 0), 5: (0, 1), 6: (0, 1)}


def test_unreadable_dates_are_reported_and_missing_ones_not(spark):
    drivers = spark.createDataFrame(
        [(1, "1990-02-30"), (2, "1990-02-28"), (3, "\\N"), (4, None)], "driverId bigint, dob string"
    )
    races = spark.createDataFrame([(7, "soon"), (8, "2001-05-06")], "raceId bigint, date string")
    got = sorted(tuple(r) for r in date_parse_failures(drivers, races).collect())
    assert got == [("drivers", 1, "1990-02-30"), ("races", 7, "soon")]
