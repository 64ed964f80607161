"""Ratings and forecasts: driver strength from duels between team-mates, and podium chances."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.laps import single_row_races
from paddock.session import checkpointed

_ROUNDS_PER_JOB = 8


def driver_strength(duels: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Drivers scored by the team-mates they beat, where beating a strong one counts more.

    ``duels`` has ``driver_a``, ``driver_b``, ``a_ahead`` and ``b_ahead``, one row per pair. Every driver
    hands ``damping`` of the own strength on to those who won against them, in proportion to the duels
    lost; what is left, and all that unbeaten drivers have, is shared out evenly. Strengths add up to
    1 and are within ``tolerance`` (relative) of the exact solution. Returns ``driver_id``,
    ``duels_won``, ``duels_lost`` and ``strength`` for all drivers with a duel that someone won.

    Shares that go to everyone only scale the solution, so rounds add up what duels pass on, starting
    from equal strengths, and the sum is scaled at the end. Each round is a join and an aggregation over
    pairs of drivers. Strengths go from executor to executor: broadcasting them, Spark would take all of
    them through the driver in every round.
    """
    sides = F.inline(F.array(
        F.struct(F.col("driver_a").alias("loser"), F.col("driver_b").alias("winner"), F.col("b_ahead").alias("n")),
        F.struct(F.col("driver_b").alias("loser"), F.col("driver_a").alias("winner"), F.col("a_ahead").alias("n")),
    ))
    losses = checkpointed(duels.select(sides).where("n > 0"))
    lost = losses.groupBy(F.col("loser").alias("driver_id")).agg(F.sum("n").alias("duels_lost"))
    won = losses.groupBy(F.col("winner").alias("driver_id")).agg(F.sum("n").alias("duels_won"))
    drivers = checkpointed(won.join(lost, "driver_id", "full").fillna(0))
    passed_on = checkpointed(
        losses.join(lost, losses["loser"] == lost["driver_id"])
        .select("loser", "winner", (F.lit(damping) * F.col("n") / F.col("duels_lost")).alias("share"))
    )
    count = drivers.count()
    if not count:
        return drivers.withColumn("strength", F.lit(0.0))
    # Strengths only grow from round to round; the round before comes along to tell by how much.
    strengths = drivers.select("driver_id", F.lit(1.0).alias("strength"), F.lit(0.0).alias("before"))
    own = drivers.select("driver_id", F.lit(1.0).alias("strength"), F.lit(1.0).alias("before"))
    while True:
        for _ in range(_ROUNDS_PER_JOB):
            received = passed_on.join(strengths.hint("shuffle_hash"), passed_on["loser"] == strengths["driver_id"])
            strengths = received.select(
                F.col("winner").alias("driver_id"), *[(F.col("share") * F.col(c)).alias(c) for c in ("strength", "before")]
            ).unionByName(own).groupBy("driver_id").agg(*[F.sum(c).alias(c) for c in ("strength", "before")])
        strengths = checkpointed(strengths)
        growth, most, total = strengths.agg(
            F.max(1 - F.col("before") / F.col("strength")), F.max("strength"), F.sum("strength")
        ).first()
        # If no strength grew by more than ``growth``, all further rounds together add at most ``growth * most`` to any.
        if growth * most / (1 - min(growth * most, 0.5)) <= tolerance:
            break
    return drivers.join(strengths, "driver_id").select(
        "driver_id", "duels_won", "duels_lost", (F.col("strength") / total).alias("strength")
    )


def driver_strength_ranking(fct: DataFrame, duels: DataFrame) -> DataFrame:
    """Every driver who won or lost a duel against a team-mate, with name and strength."""
    names = fct.groupBy("driver_id").agg(F.max("driver_name").alias("driver_name"))
    return driver_strength(duels).join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "duels_won", "duels_lost", "strength"
    )


def _earlier_record(entries: DataFrame, who: str, usual: Column) -> DataFrame:
    """Log-odds of a podium from what a driver or team did in seasons before each of their seasons.

    Seasons to forecast count as empty. Small records are drawn towards the usual share.
    """
    seasons = entries.groupBy(who, "year").agg(
        F.count_if("is_known").alias("starts"), F.count_if(F.col("is_known") & F.col("podium")).alias("podiums")
    )
    # One row per season, so even the longest career is a small window.
    earlier = Window.partitionBy(who).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    rate = (total("podiums") + 8 * usual) / (total("starts") + 8)
    return seasons.select(who, "year", F.log(rate / (1 - rate)).alias(f"{who}_record"))


def podium_forecast(results: DataFrame, races: DataFrame, first_season: int = 2020) -> DataFrame:
    """Each entry's chance of a podium in ``first_season`` and later, learned from the seasons before.

    A logistic regression, fitted by all executors, weighs the grid slot and how often driver and team
    were on the podium in earlier seasons. Nothing that happens in a forecast season plays a part, so
    a forecast could have been made before its race. Results without a race are left out; a missing
    grid slot counts as a start from the pit lane, and new drivers and teams as average ones.
    """
    seasons = single_row_races(races).select("raceId", "year").where(F.col("year").isNotNull())
    entries = (
        results.groupBy("resultId", "raceId", "driverId")
        .agg(
            F.coalesce(F.bool_or(F.col("positionOrder") <= 3), F.lit(False)).alias("podium"),
            F.coalesce(F.min("grid"), F.lit(0)).alias("grid"), F.min("constructorId").alias("constructorId"),
        )
        .join(seasons, "raceId")
        .withColumn("is_known", F.col("year") < first_season)
    )
    starts, podiums = entries.where("is_known").agg(F.count("*"), F.count_if("podium")).first()
    usual = (podiums + 1) / (starts + 2)
    grid = F.when(F.col("grid") > 0, F.col("grid")).otherwise(20).cast("double")
    known = entries.select(
        "resultId", "raceId", "driverId", "constructorId", "year", "is_known", F.col("podium").cast("double").alias("label"),
        F.log(grid).alias("grid_log"), F.least(grid, F.lit(30.0)).alias("grid_slot"), (grid <= 3).cast("double").alias("grid_front"),
    )
    for who in ("driverId", "constructorId"):
        record = _earlier_record(entries, who, F.lit(usual)).withColumnsRenamed({who: "__who", "year": "__year"})
        known = known.join(
            record, known[who].eqNullSafe(record["__who"]) & (known["year"] == record["__year"]), "left"
        ).drop("__who", "__year")
    columns = ["grid_log", "grid_slot", "grid_front", "driverId_record", "constructorId_record"]
    rows = VectorAssembler(inputCols=columns, outputCol="features").transform(known)
    ids = [F.col(a).alias(b) for a, b in (("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"))]
    asked = rows.where("not is_known")
    if not 0 < podiums < starts:
        return asked.select(*ids, F.lit(usual).alias("podium_probability"))
    model = LogisticRegression(regParam=1e-4).fit(checkpointed(rows.where("is_known").select("features", "label")))
    return model.transform(asked).select(
        *ids, vector_to_array("probability").getItem(1).alias("podium_probability")
    )
