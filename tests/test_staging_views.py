"""Staging views kept in the catalog, read by a session that didn't publish them."""

from collections import Counter

from pyspark.sql import functions as F

from paddock.plans.refresh import publish_staging_views
from paddock.plans.staging import STAGING_MODELS
from paddock.schemas import RAW_SCHEMAS
from paddock.sources.catalog import ensure_database, replace_table
from paddock.sources.raw import folder_reader


def test_views_outlast_their_session_and_follow_reloads(spark, odd_dir):
    ensure_database(spark, "views_raw")
    for _, table in STAGING_MODELS.values():
        replace_table(spark, spark.createDataFrame([], RAW_SCHEMAS[table]), "views_raw", table)
    publish_staging_views(spark, "views_raw", "views_staging")
    other = spark.newSession()
    assert all(other.table(f"views_staging.{name}").isEmpty() for name in STAGING_MODELS)

    read = folder_reader(spark, odd_dir)
    for _, table in STAGING_MODELS.values():
        replace_table(spark, read(table), "views_raw", table)
    for name, (build, table) in STAGING_MODELS.items():
        found, expected = other.table(f"views_staging.{name}"), build(read(table))
        assert found.dtypes == expected.dtypes
        rows = [Counter(r[0] for r in df.select(F.to_json(F.struct("*"))).collect()) for df in (found, expected)]
        assert rows[0] == rows[1]
