"""Mart models: the race-result fact, the two standings facts and three career dimensions.

The facts attach lookup attributes with left joins (a missing lookup keeps the row with NULLs; a
lookup key delivered twice repeats it, exactly as a SQL left join does). The dimensions aggregate
the stored result fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import rate_pct, round_half_away, season_era
from paddock.operators import first_n_distinct, left_lookup, null_safe_join, top_one

FCT_RACE_RESULTS_COLUMNS = (
    "result_id", "race_id", "driver_id", "constructor_id", "season_year", "race_round",
    "race_name", "race_date", "circuit_id", "circuit_name", "circuit_city", "circuit_country",
    "latitude", "longitude", "driver_name", "driver_code", "driver_nationality", "date_of_birth",
    "constructor_name", "constructor_nationality", "grid_position", "finish_position",
    "position_text", "points_scored", "laps_completed", "finish_time", "finish_status",
    "fastest_lap_time", "fastest_lap_speed_kph", "fastest_lap_rank", "is_winner", "is_podium",
    "is_pole_position", "is_points_finish", "is_dnf", "season_era",
)


def fct_race_results(
    stg_results: DataFrame,
    stg_races: DataFrame,
    stg_drivers: DataFrame,
    stg_constructors: DataFrame,
    stg_status: DataFrame,
    stg_circuits: DataFrame,
) -> DataFrame:
    """One wide row per result with race, circuit, driver, team, status and era attached.

    The circuit hangs off the joined race (result -> race -> circuit), so ``circuit_id`` comes
    from the circuit table and is NULL whenever either hop misses. Every lookup is a left join:
    a miss keeps the row with NULLs and a lookup key delivered twice repeats the row.
    """
    # Circuits hang off races, so races and circuits are joined first (both are lookup-sized);
    # (fact LEFT JOIN race) LEFT JOIN circuit ON race.circuit = circuit.id equals
    # fact LEFT JOIN (race LEFT JOIN circuit), and the large fact is joined once for both.
    venues = left_lookup(
        stg_races.select(
            "race_id", "season_year", "race_round", "race_name", "race_date",
            F.col("circuit_id").alias("__race_circuit_id"),
        ),
        stg_circuits, "__race_circuit_id", "circuit_id",
        {"circuit_id": "circuit_id", "circuit_name": "circuit_name", "city": "circuit_city",
         "country": "circuit_country", "latitude": "latitude", "longitude": "longitude"},
    )
    f = left_lookup(
        stg_results, venues, "race_id", "race_id",
        {c: c for c in venues.columns if c not in ("race_id", "__race_circuit_id")},
    )
    f = left_lookup(
        f, stg_drivers, "driver_id", "driver_id",
        {"full_name": "driver_name", "driver_code": "driver_code",
         "nationality": "driver_nationality", "date_of_birth": "date_of_birth"},
    )
    f = left_lookup(
        f, stg_constructors, "constructor_id", "constructor_id",
        {"constructor_name": "constructor_name",
         "constructor_nationality": "constructor_nationality"},
    )
    f = left_lookup(f, stg_status, "status_id", "status_id",
                    {"status_description": "finish_status"})
    f = f.withColumn("season_era", season_era("season_year"))
    return f.select(*FCT_RACE_RESULTS_COLUMNS)


def _with_gap_to_leader(standings: DataFrame) -> DataFrame:
    """Leader's points minus this row's points, per race.

    The leader of a race is the first row by championship position (NULL positions first), then
    standing id; NULL race ids form one group. Computed as a per-race aggregation joined back,
    so a race group is reduced map-side instead of being sorted whole in one task.
    """
    pos = F.col("championship_position")
    leader = top_one(
        standings,
        ["race_id"],
        [pos.isNotNull(), pos, F.col("standing_id"), F.col("cumulative_points")],
        {"__leader_points": F.col("cumulative_points")},
    )
    out = null_safe_join(standings, leader, ["race_id"], "left")
    return out.withColumn(
        "points_gap_to_leader", F.col("__leader_points") - F.col("cumulative_points")
    ).drop("__leader_points")


def fct_driver_standings(
    stg_driver_standings: DataFrame, stg_races: DataFrame, stg_drivers: DataFrame
) -> DataFrame:
    """Driver standing after each race with race and driver context and the gap to the leader."""
    s = _with_gap_to_leader(stg_driver_standings)
    s = left_lookup(
        s, stg_races, "race_id", "race_id",
        {"season_year": "season_year", "race_round": "race_round", "race_name": "race_name",
         "race_date": "race_date"},
    )
    s = left_lookup(
        s, stg_drivers, "driver_id", "driver_id",
        {"full_name": "driver_name", "driver_code": "driver_code",
         "nationality": "driver_nationality"},
    )
    return s.select(
        "standing_id", "race_id", "driver_id", "season_year", "race_round", "race_name",
        "race_date", "driver_name", "driver_code", "driver_nationality", "cumulative_points",
        "championship_position", "cumulative_wins", "points_gap_to_leader",
    )


def fct_constructor_standings(
    stg_constructor_standings: DataFrame, stg_races: DataFrame, stg_constructors: DataFrame
) -> DataFrame:
    """Team standing after each race with race and team context and the gap to the leader."""
    s = _with_gap_to_leader(stg_constructor_standings)
    s = left_lookup(
        s, stg_races, "race_id", "race_id",
        {"season_year": "season_year", "race_round": "race_round", "race_name": "race_name",
         "race_date": "race_date"},
    )
    s = left_lookup(
        s, stg_constructors, "constructor_id", "constructor_id",
        {"constructor_name": "constructor_name",
         "constructor_nationality": "constructor_nationality"},
    )
    return s.select(
        "standing_id", "race_id", "constructor_id", "season_year", "race_round", "race_name",
        "race_date", "constructor_name", "constructor_nationality", "cumulative_points",
        "championship_position", "cumulative_wins", "points_gap_to_leader",
    )


DRIVER_KEYS = ["driver_id", "driver_name", "driver_code", "driver_nationality", "date_of_birth"]
CONSTRUCTOR_KEYS = ["constructor_id", "constructor_name", "constructor_nationality"]


def dim_drivers(fct: DataFrame, classified_only: bool = True) -> DataFrame:
    """Career statistics per driver.

    By default only classified finishes count (rows with a finish position), which also makes
    ``total_dnfs`` 0 and leaves drivers who were never classified out. ``classified_only=False``
    counts every result, retirements included.
    """
    src = fct.where(F.col("finish_position").isNotNull()) if classified_only else fct
    races = F.count_distinct("race_id")
    stats = src.groupBy(*DRIVER_KEYS).agg(
        F.min("season_year").alias("debut_year"),
        F.max("season_year").alias("last_year"),
        F.count_distinct("season_year").alias("active_seasons"),
        races.alias("total_races"),
        F.count_if("is_winner").alias("total_wins"),
        F.count_if("is_podium").alias("total_podiums"),
        F.count_if("is_pole_position").alias("total_poles"),
        F.count_if("is_points_finish").alias("total_points_finishes"),
        F.count_if("is_dnf").alias("total_dnfs"),
        round_half_away(F.sum("points_scored"), 1).alias("total_points"),
        round_half_away(F.avg("points_scored"), 2).alias("avg_points_per_race"),
        rate_pct(F.count_if("is_winner"), races).alias("win_rate_pct"),
        rate_pct(F.count_if("is_podium"), races).alias("podium_rate_pct"),
        F.min("finish_position").alias("best_finish_position"),
        F.count_distinct("constructor_id").alias("num_constructors"),
    )
    teams = first_n_distinct(src, DRIVER_KEYS, "constructor_name", 10).withColumnRenamed(
        "constructor_name", "constructors_driven_for"
    )
    return null_safe_join(stats, teams, DRIVER_KEYS, "left")


def dim_constructors(fct: DataFrame) -> DataFrame:
    """Career statistics per team over all its results; teams without results are absent."""
    entries = F.count_distinct("race_id")
    stats = fct.groupBy(*CONSTRUCTOR_KEYS).agg(
        F.min("season_year").alias("debut_year"),
        F.max("season_year").alias("last_year"),
        F.count_distinct("season_year").alias("active_seasons"),
        entries.alias("total_race_entries"),
        F.count_if("is_winner").alias("total_wins"),
        F.count_if("is_podium").alias("total_podiums"),
        F.count_if("is_pole_position").alias("total_poles"),
        round_half_away(F.sum("points_scored"), 1).alias("total_points"),
        rate_pct(F.count_if("is_winner"), entries).alias("win_rate_pct"),
        F.count_distinct("driver_id").alias("total_drivers"),
    )
    drivers = first_n_distinct(fct, CONSTRUCTOR_KEYS, "driver_name", 15).withColumnRenamed(
        "driver_name", "notable_drivers"
    )
    return null_safe_join(stats, drivers, CONSTRUCTOR_KEYS, "left")


def _most_wins_by_name(wins: DataFrame, name: str, out: str) -> DataFrame:
    counts = wins.groupBy("circuit_id", name).agg(F.count(F.lit(1)).alias("__wins"))
    return top_one(
        counts,
        ["circuit_id"],
        [-F.col("__wins"), F.col(name).isNull(), F.col(name)],
        {out: F.col(name)},
    )


def dim_circuits(stg_circuits: DataFrame, fct: DataFrame) -> DataFrame:
    """Every circuit with its hosting record and most successful driver and team.

    Circuits that hosted nothing keep ``times_hosted`` 0 and NULL years and winners. Winners are
    grouped by name, so namesakes pool their wins and a NULL name can win; ties go to the
    smallest name.
    """
    base = stg_circuits.select(
        "circuit_id", "circuit_name", "city", "country", "latitude", "longitude",
        "altitude_metres", "wikipedia_url",
    ).distinct()
    hosted = fct.where(F.col("circuit_id").isNotNull()).groupBy("circuit_id").agg(
        F.count_distinct("race_id").alias("times_hosted"),
        F.min("season_year").alias("first_race_year"),
        F.max("season_year").alias("last_race_year"),
    )
    wins = fct.where(F.col("is_winner") & F.col("circuit_id").isNotNull())
    top_driver = _most_wins_by_name(wins, "driver_name", "most_successful_driver")
    top_team = _most_wins_by_name(wins, "constructor_name", "most_successful_constructor")
    out = (
        base.join(hosted, "circuit_id", "left")
        .join(top_driver, "circuit_id", "left")
        .join(top_team, "circuit_id", "left")
    )
    return out.select(
        "circuit_id", "circuit_name", "city", "country", "latitude", "longitude",
        "altitude_metres", "wikipedia_url",
        F.coalesce(F.col("times_hosted"), F.lit(0)).alias("times_hosted"),
        "first_race_year", "last_race_year", "most_successful_driver",
        "most_successful_constructor",
    )
