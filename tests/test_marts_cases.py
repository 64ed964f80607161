"""Hand-computed cases for the marts. All names and results are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.plans import marts


def _fct(spark, rows):
    cols = ("result_id long, race_id long, driver_id long, driver_name string, season_year long, "
            "finish_position long, points_scored double, is_winner boolean, is_podium boolean, "
            "is_pole_position boolean, is_points_finish boolean, is_dnf boolean, "
            "constructor_id long, constructor_name string, circuit_id long")
    df = spark.createDataFrame(rows, cols)
    return df.select("*", F.lit(None).cast("string").alias("driver_code"),
                     F.lit("X").alias("driver_nationality"),
                     F.lit(None).cast("date").alias("date_of_birth"),
                     F.lit(None).cast("string").alias("constructor_nationality"))


def test_dim_drivers_classified_and_all_results(spark):
    # A win for 25, a fourth place for 12 and a retirement from the only pole.
    rows = [
        (1, 10, 7, "Al B", 2000, 1, 25.0, True, True, False, True, False, 3, "T", 1),
        (2, 11, 7, "Al B", 2000, 4, 12.0, False, False, False, True, False, 3, "T", 1),
        (3, 12, 7, "Al B", 2001, None, 0.0, False, False, True, False, True, 3, "T", 1),
        # A driver with only retirements.
        (4, 12, 8, "Cy D", 2001, None, 0.0, False, False, False, False, True, 3, "T", 1),
    ]
    fct = _fct(spark, rows)
    classified = {r["driver_id"]: r for r in marts.dim_drivers(fct).collect()}
    assert set(classified) == {7}
    c = classified[7]
    assert (c["total_races"], c["total_wins"], c["total_poles"], c["total_dnfs"]) == (2, 1, 0, 0)
    assert (c["total_points"], c["avg_points_per_race"], c["win_rate_pct"]) == (37.0, 18.5, 50.0)
    every = {r["driver_id"]: r for r in marts.dim_drivers(fct, classified_only=False).collect()}
    e = every[7]
    assert (e["total_races"], e["total_poles"], e["total_dnfs"]) == (3, 1, 1)
    assert (e["avg_points_per_race"], e["win_rate_pct"], e["best_finish_position"]) == (
        12.33, 33.3, 1)
    assert 8 in every and every[8]["best_finish_position"] is None


def test_dim_constructors_one_two(spark):
    rows = [
        (1, 10, 7, "Al B", 2000, 1, 25.0, True, True, False, True, False, 3, "T", 1),
        (2, 10, 8, "Cy D", 2000, 2, 18.0, False, True, False, True, False, 3, "T", 1),
    ]
    got = marts.dim_constructors(_fct(spark, rows)).first()
    assert (got["total_race_entries"], got["total_wins"], got["total_podiums"]) == (1, 1, 2)
    assert got["win_rate_pct"] == 100.0 and got["notable_drivers"] == "Al B, Cy D"


def test_gap_to_leader_uses_position_not_points(spark):
    standings = spark.createDataFrame(
        [(1, 5, 1, 10.0, 1, "1", 0), (2, 5, 2, 12.0, 2, "2", 0), (3, 5, 3, 4.5, 3, "3", 0)],
        "standing_id long, race_id long, driver_id long, cumulative_points double, "
        "championship_position long, position_text string, cumulative_wins long",
    )
    races = spark.createDataFrame([(5, 2000, 1, "GP", None)],
                                  "race_id long, season_year long, race_round long, "
                                  "race_name string, race_date date")
    drivers = spark.createDataFrame([(1, "A", None, "X")],
                                    "driver_id long, full_name string, driver_code string, "
                                    "nationality string")
    out = marts.fct_driver_standings(standings, races, drivers)
    got = {r["standing_id"]: r["points_gap_to_leader"] for r in out.collect()}
    assert got == {1: 0.0, 2: -2.0, 3: 5.5}


def test_dim_circuits_names_and_unhosted(spark):
    circuits = spark.createDataFrame(
        [(1, "c1", "One", "x", "y", 0.0, 0.0, None, "u"), (2, "c2", "Two", "x", "y", 0.0, 0.0,
                                                          "10", "u")],
        "circuit_id long, circuit_ref string, circuit_name string, city string, country string, "
        "latitude double, longitude double, altitude_metres string, wikipedia_url string",
    )
    wins = [(i, 100 + i, i, name, 2000, 1, 25.0, True, True, False, True, False, 3, "T", 1)
            for i, name in enumerate(["Al B", "Al B", "Cy D", "Cy D", "Cy D", "Al B", "Al B"])]
    # Two drivers named Al B pool four wins against three for Cy D.
    got = {r["circuit_id"]: r for r in marts.dim_circuits(circuits, _fct(spark, wins)).collect()}
    assert got[1]["most_successful_driver"] == "Al B" and got[1]["times_hosted"] == 7
    assert got[2]["times_hosted"] == 0 and got[2]["most_successful_driver"] is None
