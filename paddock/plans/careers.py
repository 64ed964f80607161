"""Season, career and team reports over the result fact, the standings facts and the dimensions.

All of them are aggregations over ``fct_race_results`` (or the standings facts) keyed by driver,
team, season, circuit or era. Top-1 choices are aggregations, top-k lists use a per-task limit, and
the only per-driver sequences (career running totals, win streaks) are computed chunk-wise, so a
driver or team holding a large share of all results does not end up whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import rate_pct, round_half_away
from paddock.operators import (
    numbered_top,
    ordered_numbering,
    running_totals,
    top_k_per_group,
    top_one,
)

# Rounds per chunk when a per-driver sequence is computed chunk by chunk.
ROUNDS_PER_CHUNK = 32


def _flag(c: str) -> Column:
    return F.when(F.col(c), F.lit(1)).otherwise(F.lit(0))


# Leaderboards and breakdowns over the dimensions ------------------------------------------------

def driver_win_leaderboard(dim_drivers: DataFrame, size: int = 20) -> DataFrame:
    """All-time top drivers by wins, then podiums, then id (NULLs last)."""
    order = [
        F.col("total_wins").desc_nulls_last(),
        F.col("total_podiums").desc_nulls_last(),
        F.col("driver_id").asc_nulls_last(),
    ]
    top = numbered_top(dim_drivers, order, size, "leaderboard_rank")
    return top.select(
        "leaderboard_rank", "driver_id", "driver_name", "driver_nationality", "total_wins",
        "total_podiums", "total_points", "win_rate_pct",
    )


def constructor_win_leaderboard(dim_constructors: DataFrame, size: int = 20) -> DataFrame:
    """All-time top teams by wins, then podiums, then id (NULLs last)."""
    order = [
        F.col("total_wins").desc_nulls_last(),
        F.col("total_podiums").desc_nulls_last(),
        F.col("constructor_id").asc_nulls_last(),
    ]
    top = numbered_top(dim_constructors, order, size, "leaderboard_rank")
    return top.select(
        "leaderboard_rank", "constructor_id", "constructor_name", "total_wins", "total_podiums",
        "total_points", "win_rate_pct",
    )


def nationality_breakdown(dim_drivers: DataFrame) -> DataFrame:
    """Drivers, winners, wins, podiums and points per driver nationality (exact text groups)."""
    return dim_drivers.groupBy("driver_nationality").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("total_wins") > 0).alias("winners"),
        F.sum("total_wins").alias("total_wins"),
        F.sum("total_podiums").alias("total_podiums"),
        round_half_away(F.sum("total_points"), 1).alias("total_points"),
    )


def constructor_nationality_breakdown(dim_constructors: DataFrame) -> DataFrame:
    """Teams, winning teams, wins and points per team nationality."""
    return dim_constructors.groupBy("constructor_nationality").agg(
        F.count(F.lit(1)).alias("teams"),
        F.count_if(F.col("total_wins") > 0).alias("winning_teams"),
        F.sum("total_wins").alias("total_wins"),
        round_half_away(F.sum("total_points"), 1).alias("total_points"),
    )


# Season summaries ------------------------------------------------------------------------------

def _final_position(standings: DataFrame, who: str) -> DataFrame:
    """Championship position after the last round of each season, per competitor."""
    rnd = F.col("race_round")
    return top_one(
        standings.where(F.col(who).isNotNull() & F.col("season_year").isNotNull()),
        [who, "season_year"],
        [rnd.isNull(), -rnd, -F.col("standing_id")],
        {"final_position": F.col("championship_position")},
    )


def driver_season_summary(fct: DataFrame, fct_driver_standings: DataFrame) -> DataFrame:
    """Per driver and season: starts, wins, podiums, retirements, points, best finish, final place."""
    rows = fct.where(F.col("driver_id").isNotNull() & F.col("season_year").isNotNull())
    stats = rows.groupBy("driver_id", "season_year").agg(
        F.count_distinct("race_id").alias("starts"),
        F.count_if("is_winner").alias("wins"),
        F.count_if("is_podium").alias("podiums"),
        F.count_if("is_dnf").alias("dnfs"),
        F.coalesce(F.sum("points_scored"), F.lit(0.0)).alias("points"),
        F.min("finish_position").alias("best_finish"),
    )
    final = _final_position(fct_driver_standings, "driver_id")
    return stats.join(final, ["driver_id", "season_year"], "left").select(
        "driver_id", "season_year", "starts", "wins", "podiums", "dnfs", "points",
        "best_finish", "final_position",
    )


def constructor_season_summary(fct: DataFrame, fct_constructor_standings: DataFrame) -> DataFrame:
    """Per team and season: entries, cars, wins, one-two finishes, points and final place.

    Results are first reduced to one row per team, season and race, which gives the distinct race
    count and the one-two test without a distinct-count expansion.
    """
    rows = fct.where(F.col("constructor_id").isNotNull() & F.col("season_year").isNotNull())
    per_race = rows.groupBy("constructor_id", "season_year", "race_id").agg(
        F.count(F.lit(1)).alias("cars"),
        F.count_if("is_winner").alias("wins"),
        F.sum("points_scored").alias("points"),
        F.max(F.col("finish_position") == 1).alias("has_first"),
        F.max(F.col("finish_position") == 2).alias("has_second"),
    )
    stats = per_race.groupBy("constructor_id", "season_year").agg(
        F.count("race_id").alias("entries"),
        F.sum("cars").alias("cars"),
        F.sum("wins").alias("wins"),
        F.count_if(
            F.col("race_id").isNotNull() & F.col("has_first") & F.col("has_second")
        ).alias("one_two"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
    )
    final = _final_position(fct_constructor_standings, "constructor_id")
    return stats.join(final, ["constructor_id", "season_year"], "left").select(
        "constructor_id", "season_year", "entries", "cars", "wins", "one_two", "points",
        "final_position",
    )


def season_overview(fct: DataFrame) -> DataFrame:
    """Per season: races, entries, distinct winners and winning teams, average field size."""
    rows = fct.where(F.col("season_year").isNotNull())
    races = F.count_distinct("race_id")
    return rows.groupBy("season_year").agg(
        races.alias("races"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.when(F.col("is_winner"), F.col("driver_id"))).alias("distinct_winners"),
        F.count_distinct(F.when(F.col("is_winner"), F.col("constructor_id"))).alias(
            "distinct_winning_teams"
        ),
        round_half_away(F.try_divide(F.count(F.lit(1)).cast("double"), races), 2).alias(
            "avg_field"
        ),
    )


# Careers ----------------------------------------------------------------------------------------

def _timed_rows(fct: DataFrame) -> DataFrame:
    return fct.where(
        F.col("driver_id").isNotNull()
        & F.col("season_year").isNotNull()
        & F.col("race_round").isNotNull()
    )


def _round_chunk() -> list[Column]:
    return [F.col("season_year"), F.floor(F.col("race_round") / ROUNDS_PER_CHUNK)]


def career_progression(fct: DataFrame) -> DataFrame:
    """Running career totals of results, wins, podiums and points after every result."""
    rows = _timed_rows(fct).select(
        "driver_id", "result_id", "race_id", "season_year", "race_round", "points_scored",
        "position_text", "is_winner", "is_podium",
    )
    order = [
        F.col("season_year"), F.col("race_round"), F.col("race_id"), F.col("result_id"),
        F.col("points_scored").asc_nulls_first(), F.col("position_text").asc_nulls_first(),
    ]
    out = running_totals(
        rows,
        ["driver_id"],
        order,
        _round_chunk(),
        {
            "career_result_number": F.lit(1).cast("bigint"),
            "career_wins": _flag("is_winner").cast("bigint"),
            "career_podiums": _flag("is_podium").cast("bigint"),
            "career_points": F.coalesce(F.col("points_scored"), F.lit(0.0)),
        },
    )
    return out.select(
        "driver_id", "result_id", "race_id", "season_year", "race_round",
        "career_result_number", "career_wins", "career_podiums", "career_points",
    )


def _starts(fct: DataFrame) -> DataFrame:
    """One row per driver start (distinct race) with whether any of its rows was a win."""
    return _timed_rows(fct).groupBy("driver_id", "season_year", "race_round", "race_id").agg(
        F.coalesce(F.max("is_winner"), F.lit(False)).alias("won")
    )


def first_win(fct: DataFrame) -> DataFrame:
    """Each winner's first win, the starts it took, and the age on that day."""
    rows = _timed_rows(fct)
    wins = rows.where(F.col("is_winner"))
    first = top_one(
        wins,
        ["driver_id"],
        [F.col("season_year"), F.col("race_round"), F.col("race_id")],
        {
            "race_id": F.col("race_id"),
            "season_year": F.col("season_year"),
            "race_round": F.col("race_round"),
            "race_name": F.col("race_name"),
            "age_days": F.datediff(F.col("race_date"), F.col("date_of_birth")),
        },
    )
    starts = rows.select(
        "driver_id", F.col("season_year").alias("s_year"), F.col("race_round").alias("s_round"),
        F.col("race_id").alias("s_race"),
    ).distinct()
    earlier = starts.join(first.select("driver_id", "season_year", "race_round", "race_id"),
                          "driver_id")
    before = F.struct("s_year", "s_round", "s_race") < F.struct(
        "season_year", "race_round", "race_id"
    )
    counts = earlier.groupBy("driver_id").agg(F.count_distinct(F.when(before, F.col("s_race")))
                                              .alias("starts_before"))
    return first.join(counts, "driver_id", "left").select(
        "driver_id", "race_id", "season_year", "race_name",
        F.coalesce(F.col("starts_before"), F.lit(0)).alias("starts_before"), "age_days",
    )


def longest_win_streak(fct: DataFrame) -> DataFrame:
    """Each winner's longest run of consecutive won starts, crossing seasons.

    Starts are numbered per driver and so are won starts; consecutive won starts share the
    difference of the two numbers, which identifies each streak (gaps and islands).
    """
    starts = _starts(fct)
    numbered = running_totals(
        starts,
        ["driver_id"],
        [F.col("season_year"), F.col("race_round"), F.col("race_id")],
        _round_chunk(),
        {"start_no": F.lit(1).cast("bigint"), "won_no": _flag("won").cast("bigint")},
    )
    streaks = (
        numbered.where(F.col("won"))
        .withColumn("island", F.col("start_no") - F.col("won_no"))
        .groupBy("driver_id", "island")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min(F.struct("start_no", "race_id")).alias("first"),
            F.max(F.struct("start_no", "race_id")).alias("last"),
        )
    )
    return top_one(
        streaks,
        ["driver_id"],
        [-F.col("length"), F.col("first.start_no")],
        {
            "longest_streak": F.col("length"),
            "first_race_id": F.col("first.race_id"),
            "last_race_id": F.col("last.race_id"),
        },
    )


def winner_age_records(fct: DataFrame, size: int = 10) -> DataFrame:
    """The youngest and oldest race winners by age on race day."""
    wins = (
        fct.where(
            F.col("is_winner") & F.col("race_date").isNotNull()
            & F.col("date_of_birth").isNotNull()
        )
        .distinct()
        .select(
            "result_id", "race_id", "driver_id", "driver_name",
            F.datediff(F.col("race_date"), F.col("date_of_birth")).alias("age_days"),
        )
    )
    tie = [F.col("result_id").asc_nulls_last(), F.col("race_id").asc_nulls_last(),
           F.col("driver_id").asc_nulls_last(), F.col("driver_name").asc_nulls_last()]
    young = numbered_top(wins, [F.col("age_days").asc(), *tie], size, "record_rank")
    old = numbered_top(wins, [F.col("age_days").desc(), *tie], size, "record_rank")
    cols = ["record_rank", "result_id", "race_id", "driver_id", "driver_name", "age_days"]
    return young.select(F.lit("youngest").alias("kind"), *cols).unionByName(
        old.select(F.lit("oldest").alias("kind"), *cols)
    )


def pole_conversion(fct: DataFrame) -> DataFrame:
    """Poles and wins from pole per driver."""
    rows = fct.where(F.col("driver_id").isNotNull())
    poles = rows.groupBy("driver_id").agg(
        F.count_if("is_pole_position").alias("poles"),
        F.count_if(F.col("is_pole_position") & F.col("is_winner")).alias("pole_wins"),
    ).where(F.col("poles") > 0)
    return poles.withColumn("conversion_pct", rate_pct("pole_wins", "poles"))


def positions_gained(fct: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver over classified finishes from the grid."""
    rows = fct.where(
        F.col("driver_id").isNotNull() & F.col("finish_position").isNotNull()
        & (F.col("grid_position") > 0)
    ).withColumn("gain", F.col("grid_position") - F.col("finish_position"))
    return rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("classified_starts"),
        round_half_away(F.avg("gain"), 2).alias("avg_gain"),
        F.max("gain").alias("best_gain"),
        F.min("gain").alias("worst_gain"),
    )


def grid_slot_outcomes(stg_results: DataFrame) -> DataFrame:
    """Win, podium and retirement rates by starting grid slot."""
    rows = stg_results.where(F.col("grid_position").isNotNull())
    counts = rows.groupBy("grid_position").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if("is_winner").alias("wins"),
        F.count_if("is_podium").alias("podiums"),
        F.count_if("is_dnf").alias("dnfs"),
    )
    return counts.select(
        "*",
        rate_pct("wins", "starts").alias("win_pct"),
        rate_pct("podiums", "starts").alias("podium_pct"),
        rate_pct("dnfs", "starts").alias("dnf_pct"),
    )


# Teams, eras and statuses ----------------------------------------------------------------------

def constructor_reliability(fct: DataFrame) -> DataFrame:
    """Retirement rate and most frequent retirement cause per team and season."""
    keys = ["constructor_id", "season_year"]
    rows = fct.where(F.col("constructor_id").isNotNull() & F.col("season_year").isNotNull())
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cars"), F.count_if("is_dnf").alias("dnfs")
    )
    causes = rows.where(F.col("is_dnf")).groupBy(*keys, "finish_status").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = top_one(
        causes, keys,
        [-F.col("n"), F.col("finish_status").isNull(), F.col("finish_status")],
        {"top_dnf_status": F.col("finish_status")},
    )
    return stats.join(top, keys, "left").select(
        *keys, "cars", "dnfs", rate_pct("dnfs", "cars").alias("dnf_rate_pct"), "top_dnf_status"
    )


def status_breakdown_by_season(fct: DataFrame) -> DataFrame:
    """Results per finishing status and season with the status's share of the season."""
    counts = fct.where(F.col("season_year").isNotNull()).groupBy(
        "season_year", "finish_status"
    ).agg(F.count(F.lit(1)).alias("results"))
    season_total = F.sum("results").over(Window.partitionBy("season_year"))
    return counts.select(
        "season_year", "finish_status", "results",
        rate_pct(F.col("results"), season_total).alias("share_pct"),
    )


def dnf_cause_ranking(fct: DataFrame, size: int = 5) -> DataFrame:
    """The most frequent causes of not finishing in each era."""
    counts = fct.where(F.col("is_dnf") & F.col("season_era").isNotNull()).groupBy(
        "season_era", "finish_status"
    ).agg(F.count(F.lit(1)).alias("dnfs"))
    ranked = top_k_per_group(
        counts, ["season_era"],
        [F.col("dnfs").desc(), F.col("finish_status").asc_nulls_last()], size, "cause_rank",
    )
    return ranked.select("season_era", "cause_rank", "finish_status", "dnfs")


def era_constructor_dominance(fct: DataFrame) -> DataFrame:
    """Wins, share of wins and rank per team within each era."""
    counts = fct.where(F.col("is_winner") & F.col("season_era").isNotNull()).groupBy(
        "season_era", "constructor_id"
    ).agg(F.min("constructor_name").alias("constructor_name"), F.count(F.lit(1)).alias("wins"))
    era = Window.partitionBy("season_era")
    return counts.select(
        "season_era", "constructor_id", "constructor_name", "wins",
        rate_pct(F.col("wins"), F.sum("wins").over(era)).alias("share_pct"),
        F.rank().over(era.orderBy(F.col("wins").desc())).alias("era_rank"),
    )


def circuit_top_drivers(fct: DataFrame, size: int = 3) -> DataFrame:
    """The drivers with most wins at each circuit, by driver id."""
    wins = fct.where(
        F.col("is_winner") & F.col("circuit_id").isNotNull() & F.col("driver_id").isNotNull()
    ).groupBy("circuit_id", "driver_id").agg(
        F.min("driver_name").alias("driver_name"), F.count(F.lit(1)).alias("wins")
    )
    ranked = top_k_per_group(
        wins, ["circuit_id"], [F.col("wins").desc(), F.col("driver_id").asc()], size,
        "circuit_rank",
    )
    return ranked.select("circuit_id", "circuit_rank", "driver_id", "driver_name", "wins")


def fastest_circuits(fct: DataFrame) -> DataFrame:
    """Circuits ranked by the mean reported fastest-lap speed of their results."""
    speeds = fct.where(
        F.col("circuit_id").isNotNull() & F.col("fastest_lap_speed_kph").isNotNull()
    ).groupBy("circuit_id").agg(
        F.min("circuit_name").alias("circuit_name"),
        F.count(F.lit(1)).alias("samples"),
        F.avg("fastest_lap_speed_kph").alias("avg_speed_kph"),
        F.max("fastest_lap_speed_kph").alias("max_speed_kph"),
    )
    # One row per circuit: a small table, ranked in one window.
    return speeds.withColumn(
        "speed_rank", F.rank().over(Window.orderBy(F.col("avg_speed_kph").desc()))
    )


def teammate_head_to_head(fct: DataFrame) -> DataFrame:
    """Race-by-race finishing duels between team-mates per team and season.

    Pairs are formed inside one team's cars in one race (an equi-join on season, race and team),
    so the pair count is bounded by the cars a team enters in a race.
    """
    best = fct.where(
        F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()
        & F.col("season_year").isNotNull() & F.col("finish_position").isNotNull()
    ).groupBy("season_year", "race_id", "constructor_id", "driver_id").agg(
        F.min("finish_position").alias("pos")
    )
    return _duels(best, "races_together")


def teammate_career_duel(fct: DataFrame) -> DataFrame:
    """Finishing duels of any two drivers who were ever team-mates, over all teams and seasons."""
    names = fct.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.max("driver_name").alias("driver_name")
    )
    duels = teammate_head_to_head(fct).groupBy("driver_a", "driver_b").agg(
        F.countDistinct("season_year").alias("seasons"), F.countDistinct("constructor_id").alias("teams"),
        *[F.sum(c).alias(c) for c in ("races_together", "a_ahead", "b_ahead", "level")],
    )
    for side in ("a", "b"):
        duels = duels.join(
            names.select(F.col("driver_id").alias(f"driver_{side}"), F.col("driver_name").alias(f"driver_{side}_name")),
            f"driver_{side}", "left",
        )
    return duels.select(
        "driver_a", "driver_b", "driver_a_name", "driver_b_name", "seasons", "teams", "races_together",
        "a_ahead", "b_ahead", "level",
    )


# Points for finishing first to tenth.
TODAYS_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def season_points_rescored(fct: DataFrame, fct_driver_standings: DataFrame) -> DataFrame:
    """Every season scored with today's points, next to the official final position.

    A driver counts once per race, with the best finish. Positions are ranked among one row per
    driver and season.
    """
    points = F.coalesce(
        F.try_element_at(F.array(*[F.lit(p) for p in TODAYS_POINTS]),
                         F.when(F.col("pos").between(1, len(TODAYS_POINTS)), F.col("pos")).cast("int")),
        F.lit(0),
    )
    scored = (
        fct.where(F.col("driver_id").isNotNull() & F.col("season_year").isNotNull())
        .groupBy("season_year", "driver_id", "race_id")
        .agg(F.min("finish_position").alias("pos"), F.max("driver_name").alias("driver_name"))
        .groupBy("season_year", "driver_id")
        .agg(F.max("driver_name").alias("driver_name"), F.count("race_id").alias("races"),
             F.sum(points).cast("bigint").alias("rescored_points"))
    )
    latest = F.struct(F.col("race_round"), F.col("standing_id"))
    official = fct_driver_standings.where(
        F.col("driver_id").isNotNull() & F.col("season_year").isNotNull()
    ).groupBy("season_year", "driver_id").agg(
        F.max_by("championship_position", latest).alias("official_position")
    )
    place = F.rank().over(Window.partitionBy("season_year").orderBy(F.desc("rescored_points")))
    return scored.withColumn("rescored_position", place.cast("bigint")).join(
        official, ["season_year", "driver_id"], "left"
    ).select(
        "season_year", "driver_id", "driver_name", "races", "rescored_points", "rescored_position",
        "official_position",
    )


def _duels(best: DataFrame, count_name: str) -> DataFrame:
    keys = ["season_year", "race_id", "constructor_id"]
    a = best.select(*keys, F.col("driver_id").alias("driver_a"), F.col("pos").alias("pos_a"))
    b = best.select(*keys, F.col("driver_id").alias("driver_b"), F.col("pos").alias("pos_b"))
    pairs = a.join(b, keys).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("season_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.col("pos_a") < F.col("pos_b")).alias("a_ahead"),
        F.count_if(F.col("pos_b") < F.col("pos_a")).alias("b_ahead"),
        F.count_if(F.col("pos_a") == F.col("pos_b")).alias("level"),
    )


def single_season_races(stg_races: DataFrame) -> DataFrame:
    """``race_id -> season_year`` for races delivered with exactly one distinct season."""
    seasons = stg_races.select("race_id", "season_year").distinct()
    return seasons.where(F.col("race_id").isNotNull()).groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("season_year").alias("season_year")
    ).where((F.col("n") == 1) & F.col("season_year").isNotNull()).drop("n")


def teammate_qualifying_duel(stg_qualifying: DataFrame, stg_races: DataFrame) -> DataFrame:
    """Qualifying duels between team-mates per team and season."""
    q = stg_qualifying.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
        & F.col("constructor_id").isNotNull() & F.col("qualifying_position").isNotNull()
    )
    best = q.join(single_season_races(stg_races), "race_id").groupBy(
        "season_year", "race_id", "constructor_id", "driver_id"
    ).agg(F.min("qualifying_position").alias("pos"))
    return _duels(best, "duels")


def race_winning_margin(stg_results: DataFrame) -> DataFrame:
    """Finishing-time gap between winner and runner-up of every race with both times."""
    rows = stg_results.where(F.col("race_id").isNotNull())

    def place(order: int, prefix: str) -> DataFrame:
        ms, drv = F.col("finish_milliseconds"), F.col("driver_id")
        return top_one(
            rows.where(F.col("position_order") == order), ["race_id"],
            [ms.isNull(), ms, drv.isNull(), drv],
            {f"{prefix}_driver_id": drv, f"{prefix}_ms": ms},
        )

    both = place(1, "winner").join(place(2, "runner_up"), "race_id").where(
        F.col("winner_ms").isNotNull() & F.col("runner_up_ms").isNotNull()
    )
    return both.select(
        "race_id", "winner_driver_id", "runner_up_driver_id",
        (F.col("runner_up_ms") - F.col("winner_ms")).alias("margin_ms"),
    )


def constructor_driver_roster(stg_results: DataFrame, stg_races: DataFrame) -> DataFrame:
    """Sorted driver ids per team and season (a race with several seasons counts in each)."""
    seasons = stg_races.select("race_id", "season_year").distinct()
    rows = stg_results.where(
        F.col("constructor_id").isNotNull() & F.col("driver_id").isNotNull()
    ).select("race_id", "constructor_id", "driver_id")
    pairs = rows.join(seasons, "race_id").select(
        "constructor_id", "season_year", "driver_id"
    ).distinct()
    return pairs.groupBy("constructor_id", "season_year").agg(
        F.array_sort(F.collect_list("driver_id")).alias("driver_ids"),
        F.count(F.lit(1)).alias("drivers"),
    )


def season_results_listing(fct: DataFrame, season_year: int) -> DataFrame:
    """One season's results in presentation order, numbered 1, 2, ..."""
    rows = fct.where(F.col("season_year") == season_year)
    order = [
        F.col("race_round").asc_nulls_first(), F.col("finish_position").asc_nulls_first(),
        F.col("position_text").asc_nulls_first(), F.col("result_id").asc_nulls_first(),
        F.col("driver_id").asc_nulls_first(),
    ]
    rnd = F.col("race_round")
    numbered = ordered_numbering(
        rows, order, [rnd.isNotNull(), F.coalesce(rnd, F.lit(0))], "listing_order"
    )
    return numbered.select(
        "listing_order", "race_round", "race_id", "result_id", "driver_id", "driver_name",
        "constructor_name", "finish_position", "position_text", "points_scored",
    )


# Championships ---------------------------------------------------------------------------------

def _last_race_rows(standings: DataFrame) -> DataFrame:
    """Distinct standing rows of each season's last race (highest round, then largest race id)."""
    rows = standings.where(F.col("season_year").isNotNull()).distinct()
    rnd, race = F.col("race_round"), F.col("race_id")
    last = top_one(
        rows, ["season_year"], [rnd.isNull(), -rnd, race.isNull(), -race],
        {"__last_race": race},
    )
    # ``last`` has one row per season, a size bounded by the calendar, so it is broadcast: the
    # standings are filtered where they lie instead of being shuffled by a handful of seasons.
    return rows.join(F.broadcast(last), "season_year").where(
        F.col("race_id").eqNullSafe(F.col("__last_race"))
    ).drop("__last_race")


def _champions(standings: DataFrame, who: str, name: str) -> DataFrame:
    rows = _last_race_rows(standings)
    pos, pts = F.col("championship_position"), F.col("cumulative_points")
    leaders = rows.groupBy("season_year").agg(F.count_if(pos == 1).alias("__leaders"))
    rows = rows.join(leaders, "season_year")
    unique_leader = F.col("__leaders") == 1
    first_key = F.when(unique_leader & (pos == 1), F.lit(0)).otherwise(F.lit(1))
    return top_one(
        rows, ["season_year"],
        [first_key, pts.isNull(), -pts, pos.isNull(), pos, F.col(who)],
        {
            "race_id": F.col("race_id"),
            who: F.col(who),
            name: F.col(name),
            "cumulative_points": pts,
            "cumulative_wins": F.col("cumulative_wins"),
        },
    )


def season_driver_champions(fct_driver_standings: DataFrame) -> DataFrame:
    """Each season's drivers' champion from the standings after its last race."""
    return _champions(fct_driver_standings, "driver_id", "driver_name")


def season_constructor_champions(fct_constructor_standings: DataFrame) -> DataFrame:
    """Each season's constructors' champion from the team standings after its last race."""
    return _champions(fct_constructor_standings, "constructor_id", "constructor_name")


def championship_race_chart(
    fct_driver_standings: DataFrame, season_year: int, size: int = 5
) -> DataFrame:
    """Points after every round of one season for that season's final top drivers."""
    return _race_chart(fct_driver_standings, "driver_id", "driver_name", season_year, size)


def constructor_championship_chart(
    fct_constructor_standings: DataFrame, season_year: int, size: int = 5
) -> DataFrame:
    """Points after every round of one season for that season's final top teams."""
    return _race_chart(fct_constructor_standings, "constructor_id", "constructor_name", season_year, size)


def _race_chart(standings: DataFrame, who: str, name: str, season_year: int, size: int) -> DataFrame:
    season = standings.where(F.col("season_year") == season_year).distinct()
    last = _last_race_rows(season)
    pos, pts = F.col("championship_position"), F.col("cumulative_points")
    best = top_one(
        last.where(F.col(who).isNotNull()), [who],
        [pos.isNull(), pos, pts.isNull(), -pts], {"__pos": pos, "__pts": pts},
    )
    top = numbered_top(
        best,
        [F.col("__pos").asc_nulls_last(), F.col("__pts").desc_nulls_last(), F.col(who)],
        size, "final_rank",
    ).select(who, "final_rank")
    # ``top`` holds at most ``size`` rows, so broadcasting it is bounded.
    return season.join(F.broadcast(top), who).select(
        "final_rank", who, name, "race_id", "race_round", "cumulative_points",
        "championship_position",
    )



def title_race_summary(fct_driver_standings: DataFrame) -> DataFrame:
    """Per season: who led the championship, how often the lead changed, and since when the champion led.

    The leader after a race is the driver in position 1, else the one with most points. Windows hold
    one row per race of a season.
    """
    position = F.col("championship_position")
    leaders = (
        fct_driver_standings.where(F.col("season_year").isNotNull())
        .groupBy("season_year", "race_round", "race_id")
        .agg(F.min(F.struct(
            (~position.eqNullSafe(F.lit(1))).alias("behind"), (-F.col("cumulative_points")).alias("points"),
            position.isNull().alias("unplaced"), position.alias("position"), "driver_id", "driver_name",
        )).alias("leader"))
        .select("season_year", "race_round", "race_id", "leader.driver_id", "leader.driver_name")
    )
    season = Window.partitionBy("season_year")
    in_order = season.orderBy("race_round", "race_id")
    changes = F.coalesce(~F.col("driver_id").eqNullSafe(F.lag("driver_id").over(in_order)), F.lit(False))
    last = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = leaders.select(
        "season_year", "race_round", "driver_id",
        F.last("driver_id").over(last).alias("champion_id"), F.last("driver_name").over(last).alias("champion_name"),
        (changes & (F.row_number().over(in_order) > 1)).cast("int").alias("is_change"),
        F.row_number().over(in_order).alias("race"),
    ).withColumn("lead", F.sum("is_change").over(season.orderBy("race")))
    rows = rows.withColumn("last_lead", F.max("lead").over(season))
    return rows.groupBy("season_year").agg(
        F.max("champion_id").alias("champion_id"), F.max("champion_name").alias("champion_name"),
        F.count("*").alias("races"), F.count_distinct("driver_id").alias("leaders"),
        F.sum("is_change").cast("bigint").alias("lead_changes"),
        F.count_if(F.col("driver_id") == F.col("champion_id")).alias("champion_races_led"),
        F.min_by("race_round", F.when(F.col("lead") == F.col("last_lead"), F.col("race"))).alias("leading_since_round"),
    )
