"""Refresh run lock and key upsert, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from paddock.plans import refresh
from paddock.plans.refresh import Namespaces, RefreshAlreadyRunning, run_full_refresh
from paddock.sources.catalog import ensure_database, replace_table
from paddock.sources.landing import LandingIncomplete
from paddock.sources.upsert import ConflictingUpdates, upsert_table


def _lock(spark, db: str, holder: str, since: dt.datetime) -> None:
    renewed = since.replace(tzinfo=dt.timezone.utc).timestamp()
    spark.sql(
        f"CREATE TABLE {db}.refresh_lock (held BOOLEAN) USING parquet "
        f"TBLPROPERTIES ('holder' = '{holder}', 'renewed' = '{renewed:.0f}')"
    )


def test_a_second_refresh_is_refused_while_one_holds_the_lock(spark, tmp_path):
    ns = Namespaces(raw="lock_raw", marts="lock_marts")
    ensure_database(spark, ns.raw, str(tmp_path / "raw"))
    ensure_database(spark, ns.marts, str(tmp_path / "marts"))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _lock(spark, ns.marts, "another-application", now)
    with pytest.raises(RefreshAlreadyRunning):
        run_full_refresh(spark, str(tmp_path / "landing"), ns)
    spark.sql(f"DROP TABLE {ns.marts}.refresh_lock")
    # A lock older than the stale limit is taken over; the empty landing area then stops the run
    # before any load, and the lock is released.
    _lock(spark, ns.marts, "another-application", now - dt.timedelta(days=2))
    with pytest.raises(LandingIncomplete):
        run_full_refresh(spark, str(tmp_path / "landing"), ns)
    assert not spark.catalog.tableExists(f"{ns.marts}.refresh_lock")
    assert not spark.catalog.tableExists(f"{ns.raw}.results")


def test_upsert_replaces_by_key(spark, tmp_path):
    ensure_database(spark, "upsert_db", str(tmp_path / "db"))
    stored = spark.createDataFrame([(1, "1", 10.0), (2, "2", 6.0), (2, "2", 6.0), (3, "3", 4.0)],
                                   "resultId long, positionText string, points double")
    replace_table(spark, stored, "upsert_db", "results")
    fixes = spark.createDataFrame([(2, "D", 0.0), (4, "4", 3.0)],
                                  "resultId long, positionText string, points double")
    upsert_table(spark, "upsert_db", "results", fixes, ["resultId"])
    got = sorted(tuple(r) for r in spark.table("upsert_db.results").collect())
    assert got == [(1, "1", 10.0), (2, "D", 0.0), (3, "3", 4.0), (4, "4", 3.0)]
    clash = spark.createDataFrame([(1, "D", 0.0), (1, "E", 0.0)],
                                  "resultId long, positionText string, points double")
    with pytest.raises(ConflictingUpdates):
        upsert_table(spark, "upsert_db", "results", clash, ["resultId"])
    assert spark.table("upsert_db.results").count() == 4
    ordered = spark.createDataFrame([(1, "D", 0.0, 1), (1, "E", 0.0, 2)],
                                    "resultId long, positionText string, points double, seq int")
    upsert_table(spark, "upsert_db", "results", ordered, ["resultId"], order_by="seq")
    assert spark.table("upsert_db.results").where("resultId = 1").first()["positionText"] == "E"


def test_a_running_refresh_renews_its_lock_and_releases_only_its_own(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS lock_own")
    limit = dt.timedelta(seconds=2)
    lock = refresh._RefreshLock(spark, "lock_own", limit)
    lock.acquire()
    time.sleep(3)
    other = refresh._RefreshLock(spark, "lock_own", limit)
    held = other._held()
    assert held["holder"] == lock.holder and time.time() - float(held["renewed"]) <= 2
    spark.sql("DROP TABLE lock_own.refresh_lock")
    assert other._create()  # as if another application had taken over
    lock.release()
    assert other._held()["holder"] == other.holder
    spark.sql("DROP TABLE lock_own.refresh_lock")
