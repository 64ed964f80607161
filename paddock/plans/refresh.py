"""The full refresh: audit the landing files, load raw tables, publish staging, build marts, check.

Each step writes complete tables only (see :mod:`paddock.sources.catalog`), so a run stopped at any
point leaves every table either in its previous or its new complete state, and simply running the
refresh again reaches the state of one uninterrupted run. Only one refresh may be active per
marts namespace; the guard is a lock table created in that namespace.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.model import RacingModel
from paddock.plans.quality_report import (
    MART_CHECKS,
    STAGING_CHECKS,
    QualityCheckFailed,
    quality_report,
)
from paddock.plans.staging import STAGING_MODELS, STAGING_SELECTS, staging_select
from paddock.sources.catalog import ensure_database, publish_view, replace_table
from paddock.sources.landing import (
    LandingIncomplete,
    landing_manifest_audit,
    load_raw_layer,
    raw_row_counts,
)
from paddock.sources.raw import catalog_reader

MART_NAMES = (
    "fct_race_results", "fct_driver_standings", "fct_constructor_standings", "dim_drivers",
    "dim_constructors", "dim_circuits",
)
_LOCK_TABLE = "refresh_lock"
_LOG = logging.getLogger(__name__)
_ACTIVE = threading.Lock()


class RefreshAlreadyRunning(RuntimeError):
    """Another refresh holds the namespace's lock."""


@dataclass(frozen=True)
class Namespaces:
    raw: str = "raw"
    marts: str = "marts"


def publish_staging(spark: SparkSession, raw_database: str) -> DataFrame:
    """Publish the ten staging views over the raw tables and return their row counts.

    The views are session views that store no rows; publish again after each raw reload so the
    views read the new table versions.
    """
    model = RacingModel(catalog_reader(spark, raw_database))
    for name in STAGING_MODELS:
        publish_view(model.staging_view(name), name)
    return _counts(spark, list(STAGING_MODELS), "view_name", lambda n: spark.table(n))


def publish_staging_views(spark: SparkSession, raw_database: str, staging_database: str) -> None:
    """Keep the ten staging views in the catalog, under ``staging_database``.

    The views store no rows. They name the raw tables, so every session that shares the catalog
    reads them, and they show each raw reload at once without being published again. The raw tables
    must exist, if only empty. Publishing again replaces each view in one step.
    """
    ensure_database(spark, staging_database)
    for name, (raw_table, _) in STAGING_SELECTS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{staging_database}`.`{name}` AS "
            f"SELECT {', '.join(staging_select(name))} FROM `{raw_database}`.`{raw_table}`"
        )


def _counts(spark: SparkSession, names, label: str, table: Callable[[str], DataFrame]
            ) -> DataFrame:
    frames = [
        table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias(label), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staged_model(spark: SparkSession) -> RacingModel:
    """A model whose staging comes from the published staging views."""
    model = RacingModel(lambda name: None)
    for name in STAGING_MODELS:
        setattr(model, name, spark.table(name))
    return model


def build_marts(
    spark: SparkSession,
    marts_database: str,
    partition_fact_by: tuple[str, ...] = (),
    parallelism: int = 4,
) -> DataFrame:
    """Write the six marts from the published staging views; return stored row counts.

    The result fact is written first and the three dimensions read the stored fact back, so its
    joins run once per refresh. ``partition_fact_by`` (for example ``("season_year",)``) lays the
    stored fact out by those columns for large histories, so season filters prune files.
    """
    ensure_database(spark, marts_database)
    model = staged_model(spark)
    replace_table(spark, model.fct_race_results, marts_database, "fct_race_results",
                  partition_by=partition_fact_by)
    stored = RacingModel(
        lambda name: None,
        fct_reader=lambda: spark.table(f"{marts_database}.fct_race_results"),
    )
    for name in STAGING_MODELS:
        setattr(stored, name, getattr(model, name))
    # The other five marts depend only on staging and the stored fact: write them concurrently.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [
            pool.submit(replace_table, spark, getattr(stored, name), marts_database, name)
            for name in MART_NAMES[1:]
        ]
    for future in futures:
        future.result()
    return _counts(spark, MART_NAMES, "mart_name",
                   lambda n: spark.table(f"{marts_database}.{n}"))


def refresh_quality_report(spark: SparkSession, marts_database: str) -> DataFrame:
    """All 54 declared checks over the published staging views and the stored marts."""
    models = {name: spark.table(name) for name in STAGING_CHECKS}
    models.update({name: spark.table(f"{marts_database}.{name}") for name in MART_CHECKS})
    return quality_report(models, {**STAGING_CHECKS, **MART_CHECKS})


def stored_tables(spark: SparkSession, ns: Namespaces) -> DataFrame:
    """Row count of every stored table: twelve raw tables and six marts."""
    raw = raw_row_counts(spark, ns.raw).withColumn("layer", F.lit("raw"))
    marts = _counts(spark, MART_NAMES, "table_name",
                    lambda n: spark.table(f"{ns.marts}.{n}")).withColumn("layer", F.lit("marts"))
    return raw.unionByName(marts).select("table_name", "layer", "row_count")


class _RefreshLock:
    """A lock table in the marts namespace whose properties name its holder and last sign of life.

    Creating a table that exists fails, and the properties come with the table, so no one ever
    sees a lock without a holder. While the run lives a thread renews the time. A lock that hasn't
    been renewed for ``stale_after`` was left by a killed run and is taken over, so a rerun needs
    no manual cleanup and a long run keeps its lock. Only the holder's own lock is released.
    """

    def __init__(self, spark: SparkSession, database: str, stale_after: dt.timedelta):
        self.spark, self.name, self.stale_after = spark, f"`{database}`.`{_LOCK_TABLE}`", stale_after
        self.holder = uuid.uuid4().hex
        self._done = threading.Event()
        self._renewals = threading.Thread(target=self._renew, daemon=True)

    def _properties(self) -> str:
        return f"('holder' = '{self.holder}', 'renewed' = '{time.time():.0f}')"

    def _create(self) -> bool:
        try:
            self.spark.sql(
                f"CREATE TABLE {self.name} (held BOOLEAN) USING parquet TBLPROPERTIES {self._properties()}"
            )
        except AnalysisException as error:
            if "ALREADY_EXISTS" in (error.getCondition() or ""):
                return False
            raise
        return True

    def _held(self) -> dict[str, str]:
        """The lock's properties; none if there is no lock."""
        try:
            return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        except AnalysisException:
            return {}

    def _renew(self) -> None:
        while not self._done.wait(self.stale_after.total_seconds() / 10):
            try:
                if self._held().get("holder") == self.holder:
                    self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES {self._properties()}")
            except Exception:
                # The catalog may be out of reach for a moment; the next renewals come long before the lock is stale.
                _LOG.warning("the refresh lock could not be renewed", exc_info=True)

    def require(self) -> None:
        """Stop a run whose lock another one has taken over."""
        if self._held().get("holder") != self.holder:
            raise RefreshAlreadyRunning("another run took over the refresh lock")

    def acquire(self) -> None:
        if not _ACTIVE.acquire(blocking=False):
            raise RefreshAlreadyRunning("a refresh is already running in this application")
        try:
            if not self._create():
                held = self._held()
                if held and time.time() - float(held.get("renewed", 0)) <= self.stale_after.total_seconds():
                    raise RefreshAlreadyRunning(f"refresh lock held by {held.get('holder')}")
                if self._held() == held:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
                if not self._create():
                    raise RefreshAlreadyRunning("another run took over the refresh lock")
        except BaseException:
            _ACTIVE.release()
            raise
        self._renewals.start()

    def release(self) -> None:
        self._done.set()
        self._renewals.join()
        try:
            if self._held().get("holder") == self.holder:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        finally:
            _ACTIVE.release()


@contextmanager
def refresh_lock(spark: SparkSession, database: str, stale_after: dt.timedelta) -> Iterator[_RefreshLock]:
    """Hold the lock of a marts namespace, so that no other run changes its tables."""
    lock = _RefreshLock(spark, database, stale_after)
    lock.acquire()
    try:
        lock.require()
        yield lock
    finally:
        lock.release()


def run_full_refresh(
    spark: SparkSession,
    landing_root: str,
    ns: Namespaces = Namespaces(),
    fail_on_checks: bool = True,
    on_step: Callable[[str], None] | None = None,
    parallelism: int = 4,
    stale_after: dt.timedelta = dt.timedelta(minutes=10),
    partition_fact_by: tuple[str, ...] = (),
    in_parts: tuple[str, ...] = (),
) -> DataFrame:
    """Run audit, raw load, staging, marts and checks; return the quality report.

    ``in_parts`` names the tables that arrive as folders of part files instead of one file.

    A missing or empty landing file stops the run before anything is loaded. When a check fails
    the marts stay published and :class:`QualityCheckFailed` is raised after the report exists;
    the report travels on the exception as ``report``. ``on_step`` is called with each step's name
    as it starts.
    """
    ensure_database(spark, ns.raw)
    ensure_database(spark, ns.marts)
    with refresh_lock(spark, ns.marts, stale_after) as lock:
        def step(name: str) -> None:
            lock.require()
            if on_step:
                on_step(name)

        step("audit")
        audit = landing_manifest_audit(spark, landing_root, in_parts=in_parts)
        missing = [r["file_name"] for r in audit.collect()]
        if missing:
            raise LandingIncomplete(sorted(missing))
        step("raw")
        load_raw_layer(spark, landing_root, ns.raw, parallelism=parallelism, in_parts=in_parts)
        step("staging")
        publish_staging(spark, ns.raw)
        step("marts")
        build_marts(spark, ns.marts, partition_fact_by, parallelism)
        step("checks")
        rows = refresh_quality_report(spark, ns.marts).collect()
        report = spark.createDataFrame(
            rows, "model string, column_name string, check string, failures bigint, passed boolean"
        )
    failed = [(r["model"], r["column_name"], r["check"], r["failures"]) for r in rows
              if not r["passed"]]
    if failed and fail_on_checks:
        error = QualityCheckFailed(failed)
        error.report = report
        raise error
    return report
