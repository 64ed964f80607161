"""Key-based upsert of corrected rows into a stored table.

Instead of reloading everything, re-sent and corrected rows replace the stored rows with the
same key; keys not yet stored are added. The new contents are written as a new table version and
published atomically (see :mod:`paddock.sources.catalog`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.catalog import replace_table


class ConflictingUpdates(ValueError):
    """Several different update rows share a key and no order says which one wins."""


def latest_per_key(updates: DataFrame, keys: Sequence[str], order_by: str | None) -> DataFrame:
    """One update row per key: the last by ``order_by``, or the only distinct row."""
    if order_by is None:
        return updates.distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return updates.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop(
        "__rn", order_by
    )


def merge_by_key(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus the winning update row of every key.

    All stored rows of an updated key are replaced (repeated copies collapse into the update).
    """
    winners = latest_per_key(updates, keys, order_by).select(*current.columns)
    kept = current.join(winners.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(winners)


def upsert_table(
    spark: SparkSession,
    database: str,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
) -> str:
    """Apply ``updates`` to ``database.table`` by key and publish the result atomically.

    Without ``order_by`` the updates must hold one distinct row per key; otherwise the job fails
    before the table changes.
    """
    if order_by is None:
        dupes = updates.distinct().groupBy(*keys).count().where("count > 1").limit(1).count()
        if dupes:
            raise ConflictingUpdates(f"update rows conflict on key {list(keys)}")
    current = spark.table(f"{database}.{table}")
    return replace_table(spark, merge_by_key(current, updates, keys, order_by), database, table)
