"""Bringing the stored marts up to date with results that are delivered late.

Only what a delivery touches is worked out again: the fact rows of the delivered results, and the
drivers, teams and circuits whose fact rows differ after that. Everything else is copied from the
stored marts as it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import changed_rows
from paddock.plans import marts
from paddock.plans.model import RacingModel
from paddock.plans.refresh import MART_NAMES, Namespaces, refresh_lock
from paddock.plans.staging import stg_results
from paddock.session import reusable
from paddock.sources.catalog import replace_table
from paddock.sources.raw import catalog_reader
from paddock.sources.upsert import latest_per_key, upsert_table


def _of(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows whose id is among ``ids`` (``left_semi``) or isn't (``left_anti``); NULL is an id too."""
    key = ids.columns[0]
    other = ids.withColumnRenamed(key, "__id")
    return rows.join(other, rows[key].eqNullSafe(other["__id"]), how)


def apply_result_deliveries(
    spark: SparkSession,
    deliveries: DataFrame,
    ns: Namespaces = Namespaces(),
    order_by: str = "deliveryId",
    partition_fact_by: Sequence[str] = (),
    stale_after: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Put delivered result rows into the raw results and the stored marts; report what changed.

    ``deliveries`` has the columns of the raw results and ``order_by``. Of several rows for one
    ``resultId`` the last counts; it replaces all stored rows of that result, or adds one. Afterwards
    the six marts hold what building them anew would give. Returns ``mart_name``, ``row_count``,
    ``rows_removed`` and ``rows_added``, where a changed row is one removed and one added.

    Each table is replaced in one step, so readers see it whole, old or new. The fact comes last: a
    run that stops before has changed nothing that the next run relies on, and running again with
    the same deliveries changes nothing. Marts without changed rows aren't written. No refresh can
    run at the same time.
    """
    with refresh_lock(spark, ns.marts, stale_after):
        latest = reusable(latest_per_key(deliveries, ["resultId"], order_by))
        ids = latest.select("resultId")
        raw = spark.table(f"{ns.raw}.results")
        if not changed_rows(_of(raw, ids, "left_semi"), latest.select(*raw.columns)).isEmpty():
            upsert_table(spark, ns.raw, "results", latest, ["resultId"])

        model = RacingModel(catalog_reader(spark, ns.raw))
        stored = spark.table(f"{ns.marts}.fct_race_results")
        ids = ids.withColumnRenamed("resultId", "result_id")
        new = reusable(marts.fct_race_results(
            stg_results(latest), model.stg_races, model.stg_drivers, model.stg_constructors, model.stg_status,
            model.stg_circuits,
        ))
        changes = reusable(changed_rows(_of(stored, ids, "left_semi"), new))
        fact = _of(stored, ids, "left_anti").unionByName(new)

        def circuits(rows: DataFrame, ids: DataFrame) -> DataFrame:
            return marts.dim_circuits(_of(model.stg_circuits, ids, "left_semi"), rows)

        builders: dict[str, tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]] = {
            "dim_drivers": ("driver_id", lambda rows, ids: marts.dim_drivers(rows)),
            "dim_constructors": ("constructor_id", lambda rows, ids: marts.dim_constructors(rows)),
            "dim_circuits": ("circuit_id", circuits),
        }

        def bring_up_to_date(name: str) -> tuple[int, int]:
            key, build = builders[name]
            touched = changes.select(key).distinct()
            before = spark.table(f"{ns.marts}.{name}")
            after = reusable(build(_of(fact, touched, "left_semi"), touched))
            counts = _removed_and_added(changed_rows(_of(before, touched, "left_semi"), after))
            if any(counts):
                rows = _of(before, touched, "left_anti").unionByName(after)
                replace_table(spark, rows, ns.marts, name)
            return counts

        changed = dict.fromkeys(MART_NAMES, (0, 0))
        if not changes.isEmpty():
            # The dimensions don't depend on each other: work them out at the same time.
            with ThreadPoolExecutor(max_workers=len(builders)) as pool:
                changed |= zip(builders, pool.map(bring_up_to_date, builders))
            changed["fct_race_results"] = _removed_and_added(changes)
            replace_table(spark, fact, ns.marts, "fct_race_results", partition_by=partition_fact_by)
        rows = [(name, spark.table(f"{ns.marts}.{name}").count(), *changed[name]) for name in MART_NAMES]
    return spark.createDataFrame(rows, "mart_name string, row_count bigint, rows_removed bigint, rows_added bigint")


def _removed_and_added(changes: DataFrame) -> tuple[int, int]:
    n = F.col("change")
    row = changes.agg(F.sum(F.greatest(-n, F.lit(0))), F.sum(F.greatest(n, F.lit(0)))).first()
    return row[0] or 0, row[1] or 0
