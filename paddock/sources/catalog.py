"""Catalog publishing: namespaces, safely replaced tables and session views.

A stored table is published as a catalog view over a versioned physical table. A replace writes a
new version beside the old one and then re-points the view in one catalog operation, so readers
see either the complete old rows or the complete new rows, and a failed write leaves the old
version readable and unchanged. The previous version is kept for readers still using it; older
superseded versions are dropped.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_VERSION = "__v"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _versions(spark: SparkSession, database: str, name: str) -> list[str]:
    pattern = re.compile(rf"^{re.escape(name)}{_VERSION}\d+_[0-9a-f]+$")
    return sorted(
        t.name for t in spark.catalog.listTables(database)
        if not t.isTemporary and pattern.match(t.name)
    )


def current_version(spark: SparkSession, database: str, name: str) -> str | None:
    """The physical table the published view currently reads, if any."""
    versions = _versions(spark, database, name)
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    text = spark.sql(f"SHOW CREATE TABLE `{database}`.`{name}`").first()[0]
    for version in reversed(versions):
        if version in text:
            return version
    return None


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> str:
    """Fully replace the rows of ``database.name`` with ``df`` atomically for readers.

    Writing the new version runs the whole plan, so every column of every row is computed (and,
    for a typed CSV scan, validated) before anything becomes visible. ``partition_by`` lays the
    version out in folders per value, so filters on those columns skip whole folders. Returns
    the new version.
    """
    version = f"{name}{_VERSION}{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    target = f"`{database}`.`{version}`"
    try:
        writer = df.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{database}.{version}")
    except Exception:
        # Only the side table written by this call is removed; the published view is untouched.
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        raise
    previous = current_version(spark, database, name)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM {target}")
    keep = {version, previous}
    for old in _versions(spark, database, name):
        if old not in keep:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{old}`")
    return version


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a plan under ``name`` as a session view that stores no rows."""
    df.createOrReplaceTempView(name)
