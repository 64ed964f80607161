"""Audits of the raw layer: missing values, bad dates, repeated keys, orphans and reconciliations.

These reports read raw tables as delivered and tell what staging must clean or what the source
got wrong. Every one is a small number of aggregations per table; tables are scanned once per
report wherever the report allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions import MISSING_MARKER, lap_time_ms, parse_ymd_date, strict_long
from paddock.functions.cleaning import listed
from paddock.operators import check_accepted_values
from paddock.plans.laps import single_row_races
from paddock.schemas import NATURAL_KEYS, RAW_TABLES
from paddock.sources.raw import RawReader

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# Ogham space mark, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Child table, child column, parent table, parent column: every reference between raw tables.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("results", "statusId", "statuses", "statusId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("driver_standings", "raceId", "races", "raceId"),
    ("driver_standings", "driverId", "drivers", "driverId"),
    ("constructor_standings", "raceId", "races", "raceId"),
    ("constructor_standings", "constructorId", "constructors", "constructorId"),
    ("constructor_results", "raceId", "races", "raceId"),
    ("constructor_results", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
)

# Finishing-position texts accepted by the accepted-values check: status letters, then 1 to 20.
ACCEPTED_POSITION_TEXTS: tuple[str, ...] = ("R", "D", "E", "W", "F", "N") + tuple(
    str(n) for n in range(1, 21)
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def orphan_reference_report(raw: RawReader) -> DataFrame:
    """Per reference: child rows and values pointing to no parent row, and NULL child rows.

    Each child table is scanned once and counted per combination of its reference columns; every
    reference of that table then works on those counts, so the anti-join sees one row per
    distinct key instead of every child row.
    """
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, column, parent, field in REFERENCES:
        by_child.setdefault(child, []).append((column, parent, field))
    frames = []
    for child, refs in by_child.items():
        columns = [column for column, _, _ in refs]
        combos = raw(child).groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
        for column, parent, field in refs:
            per_value = combos.groupBy(F.col(column).alias("value")).agg(
                F.sum("__n").alias("n")
            )
            parents = raw(parent).select(F.col(field).alias("value")).where(
                F.col("value").isNotNull()
            ).distinct()
            found = per_value.join(parents.withColumn("__found", F.lit(True)), "value", "left")
            orphan = F.col("value").isNotNull() & F.col("__found").isNull()
            counts = found.agg(
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_values"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias(
                    "null_rows"
                ),
            )
            frames.append(counts.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col("orphan_rows").cast("bigint").alias("orphan_rows"), "orphan_values",
                F.col("null_rows").cast("bigint").alias("null_rows"),
            ))
    return _union(frames)


def missing_value_profile(raw: RawReader) -> DataFrame:
    """Per raw column: rows, NULLs, missing-value markers, blank and padded texts.

    Each table is scanned once: one aggregation computes every column's counts, and the single
    result row is turned into one row per column.
    """
    white = F.lit(WHITE_SPACE)
    frames = []
    for table in RAW_TABLES:
        df = raw(table)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(field.dataType, StringType):
                core = F.btrim(c, white)
                aggs += [
                    F.count_if(c == F.lit(MISSING_MARKER)).alias(f"m{i}"),
                    F.count_if(F.length(core) == 0).alias(f"b{i}"),
                    F.count_if((F.length(core) > 0) & (core != c)).alias(f"p{i}"),
                ]
                counts = [F.col(f"m{i}"), F.col(f"b{i}"), F.col(f"p{i}")]
            else:
                counts = [F.lit(0).cast("bigint")] * 3
            entries.append(F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                counts[0].alias("marker_count"),
                counts[1].alias("blank_count"),
                counts[2].alias("padded_count"),
            ))
        one = df.agg(*aggs)
        frames.append(one.select(
            F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"),
            F.inline(F.array(*entries)),
        ).select(
            "table_name", "column_name", "row_count", "null_count", "marker_count",
            "blank_count", "padded_count",
        ))
    return _union(frames)


def date_parse_failures(drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Birth dates and race dates that are present but not readable as calendar dates."""

    def failures(df: DataFrame, table: str, id_col: str, col: str) -> DataFrame:
        c = F.col(col)
        return df.where(listed(c) & parse_ymd_date(c).isNull()).select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
            c.alias("raw_value"),
        )

    return failures(drivers, "drivers", "driverId", "dob").unionByName(
        failures(races, "races", "raceId", "date")
    )


def raw_key_duplicates(raw: RawReader) -> DataFrame:
    """Per raw table: repeated natural keys, excess rows, exact repeats and conflicting keys.

    One aggregation over all columns gives the distinct rows with their multiplicities; a second,
    much smaller one over the natural key gives the key counts.
    """
    frames = []
    for table in RAW_TABLES:
        df = raw(table)
        keys = list(NATURAL_KEYS[table])
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        keyed = versions.groupBy(*keys).agg(
            F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__versions")
        )
        has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        counts = keyed.agg(
            F.count_if(has_key & (F.col("__rows") > 1)).alias("duplicate_keys"),
            (F.coalesce(F.sum(F.when(has_key, F.col("__rows"))), F.lit(0))
             - F.count_if(has_key)).alias("excess_rows"),
            (F.coalesce(F.sum("__rows"), F.lit(0)) - F.coalesce(F.sum("__versions"), F.lit(0)))
            .alias("repeat_rows"),
            F.count_if(has_key & (F.col("__versions") > 1)).alias("conflicting_keys"),
        )
        frames.append(counts.select(
            F.lit(table).alias("table_name"), "duplicate_keys", "excess_rows", "repeat_rows",
            "conflicting_keys",
        ))
    return _union(frames)


def _as_of_season_totals(
    standings: DataFrame, scores: DataFrame, who: str, sums: dict[str, str]
) -> DataFrame:
    """Season-to-date totals of ``scores`` attached to each standing row, by round.

    ``standings`` has (who, year, round) and its own columns; ``scores`` has (who, year, round)
    and the value columns. Both are stacked, standings carrying their row as a struct, and a
    running sum per (competitor, season) ordered by round, with scores before standings of the
    same round, gives each standing the total of all scores up to and including its round: an
    as-of lookup without a range join. Standings without a season get NULL totals.
    """
    row = F.struct(*[F.col(c) for c in standings.columns])
    dated = standings.where(F.col("year").isNotNull() & F.col(who).isNotNull())
    undated = standings.where(F.col("year").isNull() | F.col(who).isNull())
    stacked = scores.select(
        who, "year", "round", F.lit(None).cast(dated.select(row.alias("r")).schema[0].dataType)
        .alias("__row"),
        *[F.col(v).cast("double").alias(k) for k, v in sums.items()],
    ).unionByName(
        dated.select(who, "year", "round", row.alias("__row"),
                     *[F.lit(0.0).alias(k) for k in sums])
    )
    w = Window.partitionBy(who, "year").orderBy(
        F.col("round").asc_nulls_first(), F.col("__row").isNotNull()
    ).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = stacked.select("__row", *[F.sum(k).over(w).alias(k) for k in sums])
    matched = running.where(F.col("__row").isNotNull()).select(
        "__row.*", *[F.coalesce(F.col(k), F.lit(0.0)).alias(k) for k in sums]
    )
    unmatched = undated.select("*", *[F.lit(None).cast("double").alias(k) for k in sums])
    return matched.unionByName(unmatched)


def _standing_rows(standings: DataFrame, races: DataFrame) -> DataFrame:
    rows = standings.distinct()
    return rows.join(single_row_races(races).select("raceId", "year", "round"), "raceId", "left")


def driver_standings_reconciliation(
    driver_standings: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Delivered driver standings whose points or wins disagree with the season's results so far."""
    standings = _standing_rows(driver_standings, races)
    per_result = results.groupBy("resultId", "raceId", "driverId").agg(
        F.coalesce(F.max("points"), F.lit(0.0)).alias("points"),
        F.max(F.col("positionOrder") == 1).alias("won"),
    )
    seasons = single_row_races(races).select("raceId", "year", "round")
    scores = per_result.join(seasons, "raceId").select(
        "driverId", "year", "round", "points",
        F.when(F.col("won"), F.lit(1)).otherwise(F.lit(0)).alias("wins"),
    )
    out = _as_of_season_totals(
        standings, scores, "driverId", {"results_points": "points", "results_wins": "wins"}
    ).select(
        F.col("driverStandingsId").alias("standing_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("points").alias("standing_points"),
        "results_points", F.col("wins").alias("standing_wins"),
        F.col("results_wins").cast("bigint").alias("results_wins"),
    )
    differs = ~F.col("standing_points").eqNullSafe(F.col("results_points")) | ~F.col(
        "standing_wins"
    ).eqNullSafe(F.col("results_wins"))
    missing = F.col("standing_points").isNull() | F.col("results_points").isNull() | F.col(
        "standing_wins"
    ).isNull() | F.col("results_wins").isNull()
    return out.where(differs | missing)


def constructor_standings_reconciliation(
    constructor_standings: DataFrame, constructor_results: DataFrame, races: DataFrame
) -> DataFrame:
    """Delivered team standings whose points disagree with the season's race points so far."""
    standings = _standing_rows(constructor_standings, races)
    seasons = single_row_races(races).select("raceId", "year", "round")
    scores = constructor_results.distinct().join(seasons, "raceId").select(
        "constructorId", "year", "round",
        F.coalesce(F.col("points"), F.lit(0.0)).alias("points"),
    )
    out = _as_of_season_totals(
        standings, scores, "constructorId", {"results_points": "points"}
    ).select(
        F.col("constructorStandingsId").alias("standing_id"), F.col("raceId").alias("race_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("points").alias("standing_points"), "results_points",
    )
    return out.where(
        ~F.col("standing_points").eqNullSafe(F.col("results_points"))
        | F.col("standing_points").isNull() | F.col("results_points").isNull()
    )


def standings_rank_check(driver_standings: DataFrame) -> DataFrame:
    """Driver standings whose position contradicts the points order within the same race.

    A race's (position, points) pairs are counted and gathered once per race — a list bounded by
    the field of one championship — and each standing is compared against that list.
    """
    rows = driver_standings.where(
        F.col("raceId").isNotNull() & F.col("position").isNotNull() & F.col("points").isNotNull()
    ).distinct()
    table = rows.groupBy("raceId", "position", "points").agg(F.count(F.lit(1)).alias("n"))
    per_race = table.groupBy("raceId").agg(
        F.collect_list(F.struct("position", "points", "n")).alias("field")
    )
    checked = rows.join(per_race, "raceId").select(
        F.col("driverStandingsId").alias("standing_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "position", "points",
        F.aggregate(
            F.filter("field", lambda e: (e["position"] < F.col("position"))
                     & (e["points"] < F.col("points"))),
            F.lit(0).cast("bigint"), lambda acc, e: acc + e["n"],
        ).alias("out_ranked"),
        (F.aggregate(
            F.filter("field", lambda e: e["position"] == F.col("position")),
            F.lit(0).cast("bigint"), lambda acc, e: acc + e["n"],
        ) - 1).alias("same_position"),
    )
    return checked.where((F.col("out_ranked") > 0) | (F.col("same_position") > 0))


def fastest_lap_consistency_check(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Reported fastest laps in results that lap-by-lap timing does not confirm."""
    reported = results.where(listed("fastestLapTime") & listed("fastestLap")).distinct().select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        lap_time_ms("fastestLapTime").alias("reported_ms"),
        strict_long("fastestLap").alias("reported_lap"),
    )
    best = lap_times.where(F.col("milliseconds").isNotNull()).groupBy("raceId", "driverId").agg(
        F.min(F.struct("milliseconds", "lap")).alias("b")
    ).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("b.milliseconds").alias("best_ms"), F.col("b.lap").alias("best_lap"),
    )
    joined = reported.join(best, ["race_id", "driver_id"], "left")
    issue = (
        F.when(F.col("best_ms").isNull(), F.lit("no laps"))
        .when(~F.col("reported_ms").eqNullSafe(F.col("best_ms")), F.lit("time"))
        .when(~F.col("reported_lap").eqNullSafe(F.col("best_lap")), F.lit("lap"))
    )
    return joined.select(
        "result_id", "race_id", "driver_id", "reported_ms", "reported_lap", "best_ms",
        "best_lap", issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def position_text_accepted_values(stg_results: DataFrame) -> DataFrame:
    """Finishing-position texts outside the accepted list, with their row counts."""
    return check_accepted_values(stg_results, "position_text", ACCEPTED_POSITION_TEXTS)

