"""Lap-timing, pit-stop and qualifying reports.

``lap_times`` is by far the largest table (millions of rows per season span) and one driver may
hold a large share of it. Per-lap sequences are windows partitioned by (race, driver), whose size
is bounded by the laps of one race; per-driver totals are plain aggregations, which Spark combines
map-side before the shuffle. Races are attached with an equi-join on the race id; Spark broadcasts
the race side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import lap_time_ms, listed, round_half_away
from paddock.operators import top_one
from paddock.plans.careers import single_season_races

_LAP_KEYS = ["raceId", "driverId"]

# Laps that one task takes apart by race; it holds them in memory several times over.
_LAPS_PER_TASK = 600_000


def _distinct_laps(lap_times: DataFrame, *required: str) -> DataFrame:
    """Distinct lap rows with the required columns non-NULL, hash-partitioned by race.

    One shuffle by race serves the de-duplication and every later window or aggregation keyed
    by (race, driver) or (race, lap). A race holds at most its laps times its field, so no
    partition key is hot, and a driver present in most races is spread over all partitions.
    The number of partitions follows the number of laps, because laps shuffle so compactly that
    partitions sized by their bytes would hold many millions of them.
    """
    tasks = max(1, -(-lap_times.count() // _LAPS_PER_TASK))
    rows = lap_times
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    return rows.repartition(tasks, "raceId").dropDuplicates()


def single_row_races(races: DataFrame) -> DataFrame:
    """Raw races delivered as exactly one distinct row (copies collapse; conflicts drop out)."""
    distinct = races.where(F.col("raceId").isNotNull()).distinct()
    one = distinct.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("__n"),
        F.first("circuitId").alias("circuitId"),
        F.first("year").alias("year"),
        F.first("round").alias("round"),
    )
    return one.where(F.col("__n") == 1).drop("__n")


def raw_race_years(races: DataFrame) -> DataFrame:
    """``raceId -> year`` for raw races with exactly one distinct year."""
    years = races.select("raceId", "year").distinct()
    return years.where(F.col("raceId").isNotNull()).groupBy("raceId").agg(
        F.count(F.lit(1)).alias("__n"), F.first("year").alias("year")
    ).where((F.col("__n") == 1) & F.col("year").isNotNull()).drop("__n")


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """The fastest timed lap of every race, who set it, on which lap, and the laps timed."""
    rows = lap_times.where(F.col("raceId").isNotNull() & F.col("milliseconds").isNotNull())
    best = rows.groupBy("raceId").agg(
        F.min(F.struct("milliseconds", "driverId", "lap")).alias("b"),
        F.count_distinct("driverId", "lap").alias("laps_timed"),
    )
    return best.select(
        F.col("raceId").alias("race_id"),
        F.col("b.milliseconds").alias("best_ms"),
        F.col("b.driverId").alias("driver_id"),
        F.col("b.lap").alias("lap"),
        "laps_timed",
    )


def circuit_lap_record(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest timed race lap ever at every circuit, with driver, race, lap and season."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "raceId", "driverId", "lap", "milliseconds"
    )
    timed = laps.join(single_row_races(races).where(F.col("circuitId").isNotNull()), "raceId")
    return top_one(
        timed, ["circuitId"],
        [F.col("milliseconds"), F.col("year"), F.col("round"), F.col("raceId"),
         F.col("driverId"), F.col("lap")],
        {
            "record_ms": F.col("milliseconds"),
            "driver_id": F.col("driverId"),
            "race_id": F.col("raceId"),
            "lap": F.col("lap"),
            "year": F.col("year"),
        },
    ).withColumnRenamed("circuitId", "circuit_id")


def laps_led(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Laps and races led per driver and season."""
    leading = lap_times.where(F.col("position") == 1).select("raceId", "driverId", "lap").distinct()
    rows = leading.join(raw_race_years(races), "raceId")
    return rows.groupBy("driverId", "year").agg(
        F.count_distinct("raceId", "lap").alias("laps_led"),
        F.count_distinct("raceId").alias("races_led"),
    ).withColumnRenamed("driverId", "driver_id")


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost lap by lap, per driver and race."""
    rows = _distinct_laps(lap_times, "raceId", "driverId", "lap", "position")
    w = Window.partitionBy(*_LAP_KEYS).orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    steps = rows.select(
        *_LAP_KEYS, "lap", "position",
        F.when(prev_lap == F.col("lap") - 1, prev_pos - F.col("position")).alias("delta"),
    )
    return steps.groupBy(*_LAP_KEYS).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min(F.struct("lap", "position")).alias("first"),
        F.max(F.struct("lap", "position")).alias("last"),
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).alias(
            "places_gained"
        ),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).alias(
            "places_lost"
        ),
    ).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "laps",
        F.col("first.position").alias("start_position"),
        F.col("last.position").alias("end_position"), "places_gained", "places_lost",
    )


def rolling_lap_pace(lap_times: DataFrame, span: int = 5) -> DataFrame:
    """Rolling mean lap time over the current and previous ``span - 1`` lap numbers."""
    rows = _distinct_laps(lap_times, "raceId", "driverId", "lap", "milliseconds")
    w = Window.partitionBy(*_LAP_KEYS).orderBy("lap").rangeBetween(-(span - 1), 0)
    return rows.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "milliseconds",
        F.count(F.lit(1)).over(w).alias("laps_in_window"),
        F.avg("milliseconds").over(w).alias("rolling_avg_ms"),
    )


def lap_time_consistency(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean, spread and best of racing laps per driver and race, without lap 1 and pit laps."""
    rows = _distinct_laps(lap_times, "raceId", "driverId", "lap", "milliseconds")
    pit_laps = pit_stops.select("raceId", "driverId", "lap").where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull()
    ).distinct()
    racing = rows.where(F.col("lap") != 1).join(pit_laps, ["raceId", "driverId", "lap"],
                                                "left_anti")
    return racing.groupBy(*_LAP_KEYS).agg(
        F.count(F.lit(1)).alias("laps_used"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("best_ms"),
    ).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "laps_used",
        "mean_ms", "stddev_ms", "best_ms",
    )


def gap_to_leader_by_lap(lap_times: DataFrame) -> DataFrame:
    """Each driver's cumulative race time and gap to the quickest cumulative time after every lap."""
    rows = _distinct_laps(lap_times, "raceId", "driverId", "lap", "milliseconds")
    own = Window.partitionBy(*_LAP_KEYS).orderBy("lap").rangeBetween(
        Window.unboundedPreceding, 0
    )
    elapsed = rows.select(*_LAP_KEYS, "lap", F.sum("milliseconds").over(own).alias("elapsed_ms"))
    lap = Window.partitionBy("raceId", "lap")
    return elapsed.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "elapsed_ms", (F.col("elapsed_ms") - F.min("elapsed_ms").over(lap)).alias("gap_ms"),
    )


def lead_changes_per_race(lap_times: DataFrame) -> DataFrame:
    """Lead changes, laps with a leader and distinct leaders per race."""
    leading = lap_times.where(
        F.col("raceId").isNotNull() & F.col("lap").isNotNull() & F.col("driverId").isNotNull()
        & (F.col("position") == 1)
    ).select("raceId", "lap", "driverId")
    leaders = leading.groupBy("raceId", "lap").agg(F.min("driverId").alias("leader"))
    w = Window.partitionBy("raceId").orderBy("lap")
    changes = leaders.select(
        "raceId",
        (F.lag("leader").over(w).isNotNull() & (F.lag("leader").over(w) != F.col("leader")))
        .alias("changed"),
    ).groupBy("raceId").agg(
        F.count(F.lit(1)).alias("laps_with_leader"),
        F.count_if("changed").alias("lead_changes"),
    )
    distinct_leaders = leading.groupBy("raceId").agg(
        F.count_distinct("driverId").alias("distinct_leaders")
    )
    return changes.join(distinct_leaders, "raceId").select(
        F.col("raceId").alias("race_id"), "laps_with_leader", "lead_changes", "distinct_leaders"
    )


def driver_lap_totals(lap_times: DataFrame) -> DataFrame:
    """Career timed laps, races with timing, total time and best lap per driver.

    Totals are aggregations, merged map-side, so the driver holding most laps does not funnel
    its rows into one task; the distinct race count dedupes (driver, race) pairs first.
    """
    rows = lap_times.where(F.col("driverId").isNotNull()).repartition(
        "driverId", "raceId"
    ).dropDuplicates()
    per_race = rows.groupBy("driverId", "raceId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum("milliseconds").alias("total_ms"),
        F.min("milliseconds").alias("best_ms"),
    )
    return per_race.groupBy("driverId").agg(
        F.sum("laps").alias("laps"),
        F.count("raceId").alias("races"),
        F.sum("total_ms").alias("total_ms"),
        F.min("best_ms").alias("best_ms"),
    ).withColumnRenamed("driverId", "driver_id")


def lap_time_quantiles_approx(lap_times: DataFrame, races: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile lap time per season.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at most
    ``n / accuracy``, well inside 1% of the season's laps.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select("raceId", "milliseconds")
    rows = laps.join(raw_race_years(races), "raceId")
    q = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("year", "laps", F.col("q")[0].alias("median_ms"),
                    F.col("q")[1].alias("p90_ms"))


def distinct_drivers_approx(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers and teams per season with HyperLogLog++ sketches.

    Each sketch has a fixed size, so the estimate scales to any history; a relative standard
    deviation of 1% keeps estimates well within 5% of the exact counts.
    """
    rows = results.select("raceId", "driverId", "constructorId").join(raw_race_years(races),
                                                                      "raceId")
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("driverId", rsd).cast("double").alias("approx_drivers"),
        F.approx_count_distinct("constructorId", rsd).cast("double").alias("approx_teams"),
    )


# Qualifying ------------------------------------------------------------------------------------

def qualifying_gap_to_pole(stg_qualifying: DataFrame) -> DataFrame:
    """Each qualifier's best session time and gap to the fastest qualifier of the race."""
    rows = stg_qualifying.where(F.col("race_id").isNotNull()).distinct()
    best = rows.select(
        "qualify_id", "race_id", "driver_id",
        F.least(lap_time_ms("q1_time"), lap_time_ms("q2_time"), lap_time_ms("q3_time"))
        .alias("best_ms"),
    ).where(F.col("best_ms").isNotNull())
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    gaps = best.join(pole, "race_id")
    gap = F.col("best_ms") - F.col("pole_ms")
    return gaps.select(
        "qualify_id", "race_id", "driver_id", "best_ms", gap.alias("gap_ms"),
        round_half_away(F.try_divide(gap.cast("double"), F.col("pole_ms")) * 100.0, 3)
        .alias("gap_pct"),
    )


def qualifying_vs_race(stg_qualifying: DataFrame, stg_results: DataFrame) -> DataFrame:
    """Average qualifying and finishing position per driver over races with both."""
    keys = ["race_id", "driver_id"]
    quali = stg_qualifying.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    ).groupBy(*keys).agg(F.min("qualifying_position").alias("quali"))
    finish = stg_results.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    ).groupBy(*keys).agg(F.min("finish_position").alias("finish"))
    pairs = quali.join(finish, keys).where(
        F.col("quali").isNotNull() & F.col("finish").isNotNull()
    )
    return pairs.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        round_half_away(F.avg("quali"), 2).alias("avg_quali"),
        round_half_away(F.avg("finish"), 2).alias("avg_finish"),
        F.count_if(F.col("finish") < F.col("quali")).alias("ahead_of_grid"),
    )


# Pit stops -------------------------------------------------------------------------------------

def pit_stop_strategy_mix(stg_pit_stops: DataFrame) -> DataFrame:
    """How many drivers made one, two, three or more stops in each race."""
    rows = stg_pit_stops.where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
        & F.col("stop_number").isNotNull()
    )
    per_driver = rows.groupBy("race_id", "driver_id").agg(
        F.count_distinct("stop_number").alias("stops_made")
    )
    return per_driver.groupBy("race_id", "stops_made").agg(F.count(F.lit(1)).alias("drivers"))


def _ranked_values(df: DataFrame, group_by: list[str], value: str) -> DataFrame:
    """Per group and distinct non-NULL value: its count ``__c``, the count up to it and the group's."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*group_by, value).agg(
        F.count(F.lit(1)).alias("__c")
    )
    group = Window.partitionBy(*group_by)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select(
        *group_by, value, "__c", F.sum("__c").over(running).alias("__cum"),
        F.sum("__c").over(group).alias("__n"),
    )


def exact_lower_median(df: DataFrame, group_by: list[str], value: str) -> DataFrame:
    """Per group, the value at position ceil(n/2) of its n non-NULL values in ascending order.

    Values are first counted per (group, value), so a group with many rows crosses the shuffle as
    one row per distinct value; running counts over those distinct values then pick the median
    without holding a group's rows in one buffer.
    """
    ranked = _ranked_values(df, group_by, value)
    return ranked.where(F.col("__cum") >= F.ceil(F.col("__n") / 2)).groupBy(*group_by).agg(
        F.min(value).alias(f"median_{value}")
    )


def pit_stop_team_season(
    stg_pit_stops: DataFrame, stg_results: DataFrame, stg_races: DataFrame
) -> DataFrame:
    """Stop counts and stop-time statistics per team and season.

    The median is the value at position ceil(n/2) of the n timed stops in ascending order.
    """
    stops = stg_pit_stops.distinct()
    teams = stg_results.where(F.col("constructor_id").isNotNull()).groupBy(
        "race_id", "driver_id"
    ).agg(F.min("constructor_id").alias("constructor_id"))
    rows = stops.join(teams, ["race_id", "driver_id"]).join(
        single_season_races(stg_races), "race_id"
    )
    keys = ["constructor_id", "season_year"]
    ms = F.col("stop_milliseconds")
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(ms).alias("timed_stops"),
        F.avg(ms).alias("avg_ms"),
        F.min(ms).alias("min_ms"),
    )
    median = exact_lower_median(rows, keys, "stop_milliseconds").withColumnRenamed(
        "median_stop_milliseconds", "median_ms"
    )
    return stats.join(median, keys, "left")


def weekend_format_by_season(races: DataFrame) -> DataFrame:
    """Per season, race weekends listing practice, qualifying, sprint and a start time."""
    rows = races.where(F.col("year").isNotNull()).distinct()
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(listed("fp1_date")).alias("with_practice"),
        F.count_if(listed("quali_date")).alias("with_quali_session"),
        F.count_if(listed("sprint_date")).alias("with_sprint"),
        F.count_if(listed("time")).alias("with_start_time"),
    )


def qualifying_session_progression(stg_qualifying: DataFrame) -> DataFrame:
    """Per race: drivers with a time in each qualifying session and the mean gain between them.

    A session time counts when it reads as ``m:ss.mmm``. ``q1_to_q2_gain_ms`` is the mean of
    (first-session time minus second-session time) over drivers with both, likewise
    ``q2_to_q3_gain_ms``; positive means the driver went faster.
    """
    rows = stg_qualifying.where(F.col("race_id").isNotNull()).distinct().select(
        "race_id", lap_time_ms("q1_time").alias("q1"), lap_time_ms("q2_time").alias("q2"),
        lap_time_ms("q3_time").alias("q3"),
    )
    return rows.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count("q1").alias("with_q1"),
        F.count("q2").alias("with_q2"),
        F.count("q3").alias("with_q3"),
        F.avg(F.col("q1") - F.col("q2")).alias("q1_to_q2_gain_ms"),
        F.avg(F.col("q2") - F.col("q3")).alias("q2_to_q3_gain_ms"),
    )


def circuit_lap_time_profile(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit: timed laps, races with timing, fastest lap, median and 90th percentile.

    Quantiles come from the number of laps per lap time, so a circuit that hosts far more races than
    the others costs little more memory than any other. Laps meet the table of races in memory instead
    of being sorted for it.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select("raceId", "milliseconds")
    venues = single_row_races(races).where(F.col("circuitId").isNotNull()).select(
        "raceId", "circuitId"
    )
    rows = laps.join(venues.hint("shuffle_hash"), "raceId")
    quantiles = _ranked_values(rows, ["circuitId"], "milliseconds").groupBy("circuitId").agg(*[
        F.min(F.when(100 * F.col("__cum") >= percent * F.col("__n"), F.col("milliseconds"))).alias(name)
        for name, percent in (("median_ms", 50), ("p90_ms", 90))
    ])
    by_race = laps.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("laps"), F.min("milliseconds").alias("best_ms")
    )
    totals = by_race.join(venues, "raceId").groupBy("circuitId").agg(
        F.sum("laps").alias("timed_laps"),
        F.count(F.lit(1)).alias("races"),
        F.min("best_ms").alias("best_ms"),
    )
    return totals.join(quantiles, "circuitId").select(
        F.col("circuitId").alias("circuit_id"), "timed_laps", "races", "best_ms", "median_ms", "p90_ms",
    )


# Ratio to a driver's median lap above which a lap counts as an outlier (safety car, red flag).
SLOW_LAP_RATIO = 1.5


def lap_time_outliers_by_race(lap_times: DataFrame, ratio: float = SLOW_LAP_RATIO) -> DataFrame:
    """Per race and driver: timed laps, median lap, laps slower than ``ratio`` times it, slowest.

    The median is the lap at position ceil(n/2) of the driver's n distinct timed laps in that
    race, computed from per-value counts, which also tell how many laps were slow.
    """
    rows = _distinct_laps(lap_times, "raceId", "driverId", "lap", "milliseconds")
    ms, count = F.col("milliseconds"), F.col("__c")
    in_upper_half = F.col("__cum") >= F.ceil(F.col("__n") / 2)
    values = _ranked_values(rows, _LAP_KEYS, "milliseconds").withColumn(
        "median_ms", F.min(F.when(in_upper_half, ms)).over(Window.partitionBy(*_LAP_KEYS))
    )
    return values.groupBy(*_LAP_KEYS).agg(
        F.sum(count).alias("timed_laps"),
        F.first("median_ms").alias("median_ms"),
        F.sum(F.when(ms > F.col("median_ms") * ratio, count).otherwise(0)).alias("slow_laps"),
        F.max(ms).alias("slowest_ms"),
    ).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "timed_laps",
        "median_ms", "slow_laps", "slowest_ms",
    )


def pit_stop_loss_by_circuit(
    lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame
) -> DataFrame:
    """Per circuit: time lost per pit stop, from the laps into and out of the pit lane.

    A stop on lap L costs lap L plus lap L + 1 minus twice the driver's median lap in that race.
    Stops without both laps timed are left out. The joins hold the stops in memory, which are few,
    and let the laps pass by.
    """
    rows = _distinct_laps(lap_times, "raceId", "driverId", "lap", "milliseconds")
    medians = exact_lower_median(rows, _LAP_KEYS, "milliseconds")
    laps = rows.select("raceId", "driverId", "lap", "milliseconds")
    stops = pit_stops.select("raceId", "driverId", "stop", "lap").where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull()
    ).distinct()
    in_lap = laps.withColumnRenamed("milliseconds", "in_ms")
    out_lap = laps.select(
        "raceId", "driverId", (F.col("lap") - 1).alias("lap"), F.col("milliseconds").alias("out_ms")
    )
    measured = (
        stops.hint("shuffle_hash").join(in_lap, ["raceId", "driverId", "lap"])
        .hint("shuffle_hash").join(out_lap, ["raceId", "driverId", "lap"])
        .hint("shuffle_hash").join(medians, _LAP_KEYS)
        .join(single_row_races(races).where(F.col("circuitId").isNotNull())
              .select("raceId", "circuitId"), "raceId")
        .withColumn("loss_ms", F.col("in_ms") + F.col("out_ms") - 2 * F.col("median_milliseconds"))
    )
    return measured.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("stops_measured"),
        F.avg("loss_ms").alias("avg_loss_ms"),
        F.min("loss_ms").alias("min_loss_ms"),
        F.max("loss_ms").alias("max_loss_ms"),
    ).withColumnRenamed("circuitId", "circuit_id")
