"""Data-quality checks. Each returns its violations; no rows means the check passes.

The ``count_*`` variants return a one-row DataFrame with the number of failures, so many checks
can be evaluated together and combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (parent duplicates do not matter)."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()
    ).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``allowed`` (exact comparison) with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def count_unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: distinct non-NULL values that occur more than once."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))


def count_not_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with a ``failures_<column>`` count of NULL rows per column, in one scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"failures_{c}") for c in columns])


def count_relationship_failures(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """One row: child rows whose non-NULL key has no parent.

    Child keys are counted per value before the anti-join, so a hot key crosses the shuffle as
    one row per task.
    """
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("__n")
    )
    orphans = check_relationships(per_value, column, parent, field)
    return orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("failures"))
