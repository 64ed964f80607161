"""Ordering operators: numbered top-k lists and row numbers over a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.relational import running_totals


def numbered_top(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows under a total order, numbered 1..k in ``rank_name`` (int).

    The limit runs as a per-task top-k merged on one task (``TakeOrderedAndProject``), so only
    ``k`` rows per task ever move; the numbering window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int, rank_name: str
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k (int).

    ``row_number() <= k`` lets Spark apply the limit inside each task before the shuffle, so a
    large group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def ordered_numbering(
    df: DataFrame, order_by: Sequence[Column], chunk_by: Sequence[Column], name: str
) -> DataFrame:
    """Number all rows 1, 2, ... in ``order_by`` order without sorting everything in one task.

    ``chunk_by`` are non-NULL expressions that coarsen the order (for example the round of a
    race); rows are numbered inside each chunk and offset by the sizes of earlier chunks.
    """
    out = running_totals(df, [], order_by, chunk_by, {name: F.lit(1)})
    return out.withColumn(name, F.col(name).cast("int"))
