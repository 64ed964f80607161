"""Reports that each apply one building block of the models to whole tables.

The staging views and marts compose these blocks; here each one runs on its own so it can be
inspected, timed and checked in isolation: the projection and flag expressions, the lookup joins,
the grouped measures, the windows and sorts, the scalar cleaning functions and the data checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import (
    full_name,
    is_missing,
    nullif_marker,
    nullif_zero,
    parse_ymd_date,
    rate_pct,
    round_half_away,
    safe_divide,
    season_era,
    strict_double,
    strict_long,
)
from paddock.operators import (
    check_not_null,
    check_relationships,
    check_unique,
    first_n_distinct,
    left_lookup,
    project_rename,
    top_one,
)

DRIVER = "driver_id"


# Projections, flags and filters -----------------------------------------------------------------

def team_columns_renamed(constructors: DataFrame) -> DataFrame:
    """Team columns kept, reordered and renamed into the staging naming scheme."""
    return project_rename(constructors, {
        "constructorId": "constructor_id", "constructorRef": "constructor_ref",
        "name": "constructor_name", "nationality": "constructor_nationality",
        "url": "wikipedia_url",
    })


def comparison_flags(results: DataFrame) -> DataFrame:
    """Winner, podium, pole and points-finish flags from raw results; NULL in gives NULL out."""
    return results.select(
        F.col("resultId").alias("result_id"),
        (F.col("positionOrder") == 1).alias("is_winner"),
        (F.col("positionOrder") <= 3).alias("is_podium"),
        (F.col("grid") == 1).alias("is_pole_position"),
        (F.col("points") > 0).alias("is_points_finish"),
    )


def missing_flag(results: DataFrame) -> DataFrame:
    """Whether each result has no classified position (NULL or the marker); never NULL."""
    return results.select(
        F.col("resultId").alias("result_id"), F.col("position"),
        is_missing("position").alias("is_dnf"),
    )


def filter_not_null(fct: DataFrame) -> DataFrame:
    """Classified finishes only: results with a finish position."""
    return fct.where(F.col("finish_position").isNotNull()).select(
        "result_id", "race_id", DRIVER, "finish_position", "points_scored"
    )


def filter_flag(fct: DataFrame) -> DataFrame:
    """Winning results only; false and NULL flags are dropped."""
    return fct.where(F.col("is_winner")).select(
        "result_id", "race_id", DRIVER, "season_year", "circuit_id"
    )


def range_bucket(races: DataFrame) -> DataFrame:
    """Each race's season labelled with its era; years outside every era give NULL."""
    return races.select(F.col("raceId").alias("race_id"), F.col("year").alias("season_year"),
                        season_era("year").alias("season_era"))


# Joins ---------------------------------------------------------------------------------------------

def star_left_join(stg_results: DataFrame, stg_drivers: DataFrame,
                   stg_constructors: DataFrame) -> DataFrame:
    """Results with driver and team names attached; orphans keep their row with NULL names."""
    f = left_lookup(stg_results.select("result_id", DRIVER, "constructor_id"), stg_drivers,
                    DRIVER, DRIVER, {"full_name": "driver_name"})
    return left_lookup(f, stg_constructors, "constructor_id", "constructor_id",
                       {"constructor_name": "constructor_name"})


def snowflake_left_join(stg_results: DataFrame, stg_races: DataFrame,
                        stg_circuits: DataFrame) -> DataFrame:
    """Results with their circuit found through the race; the circuit id comes from the circuit."""
    venue = left_lookup(
        stg_races.select("race_id", F.col("circuit_id").alias("__race_circuit")),
        stg_circuits, "__race_circuit", "circuit_id",
        {"circuit_id": "circuit_id", "circuit_name": "circuit_name"},
    )
    return left_lookup(stg_results.select("result_id", "race_id"), venue, "race_id", "race_id",
                       {"circuit_id": "circuit_id", "circuit_name": "circuit_name"})


def preserving_left_join(stg_circuits: DataFrame, fct: DataFrame) -> DataFrame:
    """Every circuit with its race count; unused circuits keep 0 and NULL first and last years.

    The fact is aggregated by circuit before the join, so the join sees one row per circuit.
    """
    hosted = fct.where(F.col("circuit_id").isNotNull()).groupBy("circuit_id").agg(
        F.count_distinct("race_id").alias("times_hosted"),
        F.min("season_year").alias("first_race_year"),
        F.max("season_year").alias("last_race_year"),
    )
    base = stg_circuits.select("circuit_id", "circuit_name").distinct()
    return base.join(hosted, "circuit_id", "left").select(
        "circuit_id", "circuit_name",
        F.coalesce(F.col("times_hosted"), F.lit(0)).alias("times_hosted"),
        "first_race_year", "last_race_year",
    )


def join_derived(stg_circuits: DataFrame, fct: DataFrame) -> DataFrame:
    """Circuits with two one-row-per-circuit results attached: race count and top winner name."""
    counts = preserving_left_join(stg_circuits, fct).select("circuit_id", "times_hosted")
    top = top1_per_group(fct)
    base = stg_circuits.select("circuit_id", "circuit_name").distinct()
    return base.join(counts, "circuit_id", "left").join(top, "circuit_id", "left")


# Grouped measures -------------------------------------------------------------------------------

def group_count(fct: DataFrame) -> DataFrame:
    """Wins per circuit and winner name; NULL keys form their own groups."""
    return fct.where(F.col("is_winner")).groupBy("circuit_id", "driver_name").agg(
        F.count(F.lit(1)).alias("wins")
    )


def group_min_max(fct: DataFrame) -> DataFrame:
    """First and last season and best finish per driver; NULLs are skipped."""
    return fct.groupBy(DRIVER).agg(
        F.min("season_year").alias("first_season"), F.max("season_year").alias("last_season"),
        F.min("finish_position").alias("best_finish_position"),
    )


def count_distinct(fct: DataFrame) -> DataFrame:
    """Exact distinct seasons, races and teams per driver in one aggregation."""
    return fct.groupBy(DRIVER).agg(
        F.count_distinct("season_year").alias("seasons"),
        F.count_distinct("race_id").alias("races"),
        F.count_distinct("constructor_id").alias("teams"),
    )


def count_if(fct: DataFrame) -> DataFrame:
    """Wins, podiums and poles per driver; 0 when there are none."""
    return fct.groupBy(DRIVER).agg(
        F.count_if("is_winner").alias("wins"), F.count_if("is_podium").alias("podiums"),
        F.count_if("is_pole_position").alias("poles"),
    )


def group_sum(fct: DataFrame) -> DataFrame:
    """Total points per driver, rounded to one place."""
    return fct.groupBy(DRIVER).agg(round_half_away(F.sum("points_scored"), 1).alias("points"))


def group_avg(fct: DataFrame) -> DataFrame:
    """Mean points per result row per driver, rounded to two places."""
    return fct.groupBy(DRIVER).agg(
        round_half_away(F.avg("points_scored"), 2).alias("avg_points")
    )


def rate_pct_per_driver(fct: DataFrame) -> DataFrame:
    """Wins per distinct race, as a percentage rounded to one place; may exceed 100."""
    return fct.groupBy(DRIVER).agg(
        rate_pct(F.count_if("is_winner"), F.count_distinct("race_id")).alias("win_rate_pct")
    )


def string_agg_limited(fct: DataFrame) -> DataFrame:
    """The first ten distinct team names of each driver in code-point order."""
    return first_n_distinct(fct, [DRIVER], "constructor_name", 10).withColumnRenamed(
        "constructor_name", "teams"
    )


# Windows and sorts ------------------------------------------------------------------------------

def gap_to_leader(fct_driver_standings: DataFrame) -> DataFrame:
    """Each standing's points gap to the race's leader by position."""
    return fct_driver_standings.select(
        "standing_id", "race_id", DRIVER, "championship_position", "cumulative_points",
        "points_gap_to_leader",
    )


def top1_per_group(fct: DataFrame) -> DataFrame:
    """The winner name with most wins at each circuit (ties to the smallest name, NULL last)."""
    counts = group_count(fct).where(F.col("circuit_id").isNotNull())
    return top_one(
        counts, ["circuit_id"],
        [-F.col("wins"), F.col("driver_name").isNull(), F.col("driver_name")],
        {"driver_name": F.col("driver_name"), "wins": F.col("wins")},
    )


def sort_ascending(fct: DataFrame) -> DataFrame:
    """All results in season, round and finishing order (retirements first in each race)."""
    return fct.select(
        "season_year", "race_round", "finish_position", "result_id", "race_id", DRIVER
    ).orderBy(
        F.col("season_year").asc_nulls_first(), F.col("race_round").asc_nulls_first(),
        F.col("finish_position").asc_nulls_first(), F.col("result_id").asc_nulls_first(),
    )


def sort_descending(dim_drivers: DataFrame) -> DataFrame:
    """All drivers in leaderboard order: wins, then podiums, descending."""
    return dim_drivers.select(DRIVER, "driver_name", "total_wins", "total_podiums").orderBy(
        F.col("total_wins").desc_nulls_last(), F.col("total_podiums").desc_nulls_last(),
        F.col(DRIVER).asc_nulls_last(),
    )


# Scalar functions ---------------------------------------------------------------------------------

def nullif_marker_columns(results: DataFrame) -> DataFrame:
    """The seven result text columns with the missing-value marker turned into NULL."""
    cols = ["position", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime",
            "fastestLapSpeed"]
    return results.select(F.col("resultId").alias("result_id"),
                          *[nullif_marker(c).alias(c) for c in cols])


def nullif_zero_column(pit_stops: DataFrame) -> DataFrame:
    """Pit-stop times with 0 (unknown) turned into NULL."""
    return pit_stops.select("raceId", "driverId", "stop",
                            nullif_zero("milliseconds").alias("milliseconds"))


def cast_long_columns(results: DataFrame) -> DataFrame:
    """Result position, time, fastest lap and rank as strict integers (junk fails the job)."""
    return results.select(
        F.col("resultId").alias("result_id"),
        *[strict_long(c).alias(c) for c in ("position", "milliseconds", "fastestLap", "rank")],
    )


def cast_double_column(results: DataFrame) -> DataFrame:
    """Fastest-lap speed as a strict double (junk fails the job)."""
    return results.select(F.col("resultId").alias("result_id"),
                          strict_double("fastestLapSpeed").alias("fastest_lap_speed_kph"))


def cast_string_column(circuits: DataFrame) -> DataFrame:
    """Circuit altitude kept as text, with the marker turned into NULL."""
    return circuits.select(F.col("circuitId").alias("circuit_id"),
                           nullif_marker(F.col("alt").cast("string")).alias("altitude_metres"))


def safe_parse_date_columns(drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Birth dates and race dates read leniently; unreadable text gives NULL."""
    born = drivers.select(F.lit("drivers").alias("table_name"),
                          F.col("driverId").alias("row_id"), F.col("dob").alias("raw_value"),
                          parse_ymd_date("dob").alias("parsed"))
    held = races.select(F.lit("races").alias("table_name"), F.col("raceId").alias("row_id"),
                        F.col("date").alias("raw_value"), parse_ymd_date("date").alias("parsed"))
    return born.unionByName(held)


def concat_name(drivers: DataFrame) -> DataFrame:
    """Driver full names; NULL when either part is NULL."""
    return drivers.select(F.col("driverId").alias("driver_id"),
                          full_name("forename", "surname").alias("full_name"))


def safe_divide_per_driver(fct: DataFrame) -> DataFrame:
    """Points per distinct race per driver, unrounded; NULL when there are no races."""
    return fct.groupBy(DRIVER).agg(
        safe_divide(F.sum("points_scored"), F.count_distinct("race_id")).alias("points_per_race")
    )


def round_half_away_per_driver(fct: DataFrame) -> DataFrame:
    """Mean points per driver rounded to 1 and 2 places, halves away from zero."""
    return fct.groupBy(DRIVER).agg(F.avg("points_scored").alias("__avg")).select(
        DRIVER, round_half_away("__avg", 1).alias("avg_1"),
        round_half_away("__avg", 2).alias("avg_2"),
    )


# Checks -----------------------------------------------------------------------------------------

def duplicate_result_ids(results: DataFrame) -> DataFrame:
    """Result ids delivered more than once, with their row counts."""
    return check_unique(results, "resultId")


def results_without_team(results: DataFrame) -> DataFrame:
    """Result rows whose team id is NULL."""
    return check_not_null(results, "constructorId").select("resultId", "raceId", "driverId")


def results_with_unknown_driver(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Result rows whose driver id matches no driver."""
    return check_relationships(results, "driverId", drivers, "driverId").select(
        "resultId", "raceId", "driverId"
    )
