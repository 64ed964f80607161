"""Invariants that hold on any input: staging keeps rows, wins never exceed podiums."""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans.refresh import build_marts, publish_staging
from paddock.plans.staging import STAGING_MODELS
from paddock.sources.catalog import ensure_database, replace_table
from paddock.sources.raw import folder_reader


def test_staging_keeps_row_counts(spark, odd_dir):
    read = folder_reader(spark, odd_dir)
    for name, (_, raw_table) in STAGING_MODELS.items():
        assert getattr(jobs, name)(spark, odd_dir).count() == read(raw_table).count()


def test_wins_never_exceed_podiums(spark, odd_dir):
    for name in ("dim_drivers", "dim_drivers_all_results", "dim_constructors"):
        df = getattr(jobs, name)(spark, odd_dir)
        assert df.where(F.col("total_wins") > F.col("total_podiums")).count() == 0


def test_partitioned_fact_reads_the_same_rows(spark, sf0001, tmp_path):
    read = folder_reader(spark, sf0001)
    ensure_database(spark, "inv_raw", str(tmp_path / "raw"))
    for name in {t for _, t in STAGING_MODELS.values()}:
        replace_table(spark, read(name), "inv_raw", name)
    publish_staging(spark, "inv_raw")
    counts = {r[0]: r[1] for r in build_marts(spark, "inv_marts", ("season_year",)).collect()}
    stored = spark.table("inv_marts.fct_race_results")
    assert counts["fct_race_results"] == jobs.fct_race_results(spark, sf0001).count()
    assert stored.columns == jobs.fct_race_results(spark, sf0001).columns
    plan = stored.where("season_year = 2000")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_year" in plan


def test_republished_staging_shows_reloaded_rows(spark, sf0001, tmp_path):
    read = folder_reader(spark, sf0001)
    ensure_database(spark, "repub_raw", str(tmp_path / "raw"))
    for name in {t for _, t in STAGING_MODELS.values()}:
        replace_table(spark, read(name), "repub_raw", name)
    publish_staging(spark, "repub_raw")
    before = spark.table("stg_results").count()
    replace_table(spark, read("results").where("positionOrder <= 3"), "repub_raw", "results")
    publish_staging(spark, "repub_raw")
    after = spark.table("stg_results").count()
    assert after == read("results").where("positionOrder <= 3").count() < before
