"""Driver strength against a direct solution, podium forecasts against outcomes, and title races by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import ratings
from paddock.plans.careers import title_race_summary
from paddock.plans.ratings import driver_strength, podium_forecast
from paddock.sources.raw import folder_reader


def test_strength_equals_the_direct_solution(spark):
    source = np.random.default_rng(2)
    pairs = sorted({tuple(sorted(p)) for p in source.integers(0, 40, (70, 2)).tolist() if p[0] != p[1]})
    duels = [(a, b, *source.integers(0, 5, 2).tolist()) for a, b in pairs] + [(90, 91, 7, 0), (92, 93, 0, 0)]
    drivers = sorted({d for a, b, x, y in duels if x + y for d in (a, b)})
    place, n = {d: i for i, d in enumerate(drivers)}, len(drivers)
    lost = np.zeros((n, n))
    for a, b, ahead, behind in duels:
        if ahead + behind:
            lost[place[b], place[a]], lost[place[a], place[b]] = ahead, behind
    all_lost = lost.sum(1)
    passed = np.where(all_lost[:, None] > 0, lost / np.maximum(all_lost, 1)[:, None], 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed.T, np.full(n, 0.15 / n))
    got = {r.driver_id: r for r in driver_strength(
        spark.createDataFrame(duels, "driver_a bigint, driver_b bigint, a_ahead bigint, b_ahead bigint")
    ).collect()}
    assert sorted(got) == drivers
    assert [got[d].strength for d in drivers] == pytest.approx(exact.tolist(), rel=1e-3)
    assert [(got[d].duels_won, got[d].duels_lost) for d in drivers] == list(zip(lost.sum(0), all_lost))


def test_rounds_do_not_broadcast_the_strengths(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(ratings, "checkpointed", noted)
    duels = [(1, 2, 3, 1), (2, 3, 2, 2), (1, 3, 0, 1)]
    driver_strength(spark.createDataFrame(duels, "driver_a bigint, driver_b bigint, a_ahead bigint, b_ahead bigint"))
    rounds = [plan for plan in plans if "before" in plan]
    assert rounds and not any("Broadcast" in plan for plan in rounds)


def test_forecasts_beat_the_usual_share_and_see_no_outcome(spark, sf001):
    read = folder_reader(spark, sf001)
    results, races = read("results"), read("races")
    forecast = {(r[0], r[1], r[2]): r[3] for r in podium_forecast(results, races, 2020).collect()}
    year = races.select("raceId", "year").distinct()
    seen = results.join(year, "raceId").groupBy("resultId", "raceId", "driverId").agg(
        F.max((F.col("positionOrder") <= 3).cast("int")), F.max("year")
    ).collect()
    outcome = {tuple(r)[:3]: r[3] for r in seen if r[4] >= 2020}
    assert forecast.keys() == outcome.keys()
    usual = np.mean([r[3] for r in seen if r[4] < 2020])
    error = np.mean([(forecast[k] - outcome[k]) ** 2 for k in outcome])
    assert error <= 0.9 * np.mean([(usual - v) ** 2 for v in outcome.values()])
    late = year.where("year >= 2020").select("raceId", F.lit(True).alias("late"))
    hidden = results.join(late, "raceId", "left").select(*[
        F.when(F.col("late"), F.lit(1)).otherwise(F.col(c)).alias(c) if c in ("positionOrder", "points", "laps", "statusId") else c
        for c in results.columns
    ])
    again = {(r[0], r[1], r[2]): r[3] for r in podium_forecast(hidden, races, 2020).collect()}
    assert again == pytest.approx(forecast)
    assert {r[3] for r in podium_forecast(results.limit(3), races, 1900).collect()} <= {0.5}


def test_title_race_by_hand(spark):
    rows = [
        # Season 1: driver 1 leads, then 2, then 1 for the last two races.
        (1, 1, 11, 1, "A", 9.0, 1), (1, 1, 11, 2, "B", 6.0, 2), (1, 2, 12, 2, "B", 12.0, None), (1, 2, 12, 1, "A", 9.0, 5),
        (1, 3, 13, 1, "A", 18.0, 1), (1, 3, 13, 2, "B", 20.0, 2), (1, 4, 14, 1, "A", 18.0, 1), (1, 4, 14, 1, "A", 18.0, 1),
        (2, 7, 21, 3, None, 1.0, None), (None, 1, 31, 3, "C", 1.0, 1),
    ]
    standings = spark.createDataFrame(
        rows, "season_year bigint, race_round bigint, race_id bigint, driver_id bigint, driver_name string, "
        "cumulative_points double, championship_position bigint"
    )
    assert {tuple(r) for r in title_race_summary(standings).collect()} == {
        (1, 1, "A", 4, 2, 2, 3, 3), (2, 3, None, 1, 1, 0, 1, 7),
    }
