"""Joins, top-k and running totals written to stay balanced when one key is very hot.

Windows partitioned by a key that may hold a large share of all rows (one driver, one team) put
that share into one task. The operators here avoid that: top-1 per group is an aggregation (partial
aggregation collapses a hot group before the shuffle), name lists rank distinct pairs with a
per-task limit, and running totals are computed chunk by chunk and stitched with chunk offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on same-named keys where NULL matches NULL; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys], *[
        c for c in right.columns if c not in keys
    ])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__rk_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__rk_{k}" for k in keys])


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two tables of the same columns don't have equally often, NULLs being equal.

    ``change`` is how often ``after`` has the row more; negative where ``before`` has it more.
    Repeated rows are added up in every task before the one shuffle.
    """
    both = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("change").alias("change")).where("change != 0")


def project_rename(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Keep, reorder and rename columns: ``columns`` maps input name to output name, in order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Attach lookup attributes to a fact with a left outer equi-join.

    ``columns`` maps lookup column to output name. Facts without a match keep their row with NULL
    attributes; a key present twice in the lookup repeats the fact row. No broadcast is forced:
    Spark broadcasts the lookup only when its measured size is under the broadcast threshold
    (statically or at run time through adaptive execution) and falls back to a shuffle join.
    """
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    d = dim.select(
        F.col(dim_key).alias("__lookup_key"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    return fact.join(d, key == d["__lookup_key"], "left").drop("__lookup_key")


def top_one(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    payload: dict[str, Column],
) -> DataFrame:
    """One row per group: the payload of the row that is first under ``order_by`` (ascending).

    Express descending order by negating numbers and NULL placement with explicit flags. This is
    an aggregation over ``min(struct(...))``, so a hot group is reduced before the shuffle.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order_by)]
    fields += [v.alias(k) for k, v in payload.items()]
    best = df.groupBy(*group_by).agg(F.min(F.struct(*fields)).alias("__best"))
    return best.select(*group_by, *[F.col(f"__best.{k}").alias(k) for k in payload])


def first_n_distinct(
    df: DataFrame, group_by: Sequence[str], value: str, n: int, sep: str = ", "
) -> DataFrame:
    """Per group, the first ``n`` distinct non-NULL values in code-point order joined by ``sep``.

    Distinct (group, value) pairs are ranked with ``row_number() <= n``; Spark applies that limit
    inside each task before the shuffle, so a group with many values never ships them all.
    Groups without any non-NULL value are absent (callers left-join and get NULL).
    """
    pairs = df.where(F.col(value).isNotNull()).select(*group_by, value).distinct()
    w = Window.partitionBy(*group_by).orderBy(F.col(value).asc())
    ranked = pairs.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    return ranked.groupBy(*group_by).agg(
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias(value)
    )


def _sums_before(
    totals: DataFrame, partition_by: Sequence[str], chunks: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Per chunk, the sums (``__off_`` columns) of the ``__tot_`` columns over all earlier chunks."""
    outer = [*partition_by, *chunks[:-1]]
    earlier = (
        Window.partitionBy(*outer).orderBy(chunks[-1]).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = totals.select(
        *outer, chunks[-1],
        *[F.coalesce(F.sum(f"__tot_{k}").over(earlier), F.lit(0)).alias(f"__off_{k}") for k in names],
    )
    if len(chunks) == 1:
        return within
    coarser = totals.groupBy(*outer).agg(*[F.sum(f"__tot_{k}").alias(f"__tot_{k}") for k in names])
    before = _sums_before(coarser, partition_by, chunks[:-1], names).withColumnsRenamed(
        {f"__off_{k}": f"__before_{k}" for k in names}
    )
    return within.join(before, outer).select(
        *outer, chunks[-1],
        *[(F.col(f"__off_{k}") + F.col(f"__before_{k}")).alias(f"__off_{k}") for k in names],
    )


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    chunk_by: Sequence[Column],
    sums: dict[str, Column],
) -> DataFrame:
    """Inclusive running sums per partition key in ``order_by`` order, safe for hot keys.

    ``chunk_by`` must coarsen the order: every row of an earlier chunk sorts before every row of a
    later chunk (for example season and a band of rounds). Rows are summed inside each chunk with
    a window partitioned by (key, chunk), and the sums of all earlier chunks are added. Those are
    worked out in levels, one per chunk column: bands within their season, then seasons. A key that
    holds a third of all rows is therefore spread over many tasks, and no window over chunk totals
    is longer than one chunk column has values. Partition keys and chunk columns must be non-NULL.
    """
    chunk_names = [f"__chunk{i}" for i in range(len(chunk_by))]
    base = df.select("*", *[c.alias(n) for c, n in zip(chunk_by, chunk_names)])
    keys = [*partition_by, *chunk_names]
    w_local = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base.select("*", *[F.sum(v).over(w_local).alias(f"__local_{k}") for k, v in sums.items()])
    totals = local.groupBy(*keys).agg(*[F.sum(v).alias(f"__tot_{k}") for k, v in sums.items()])
    offsets = _sums_before(totals, partition_by, chunk_names, list(sums))
    out = local.join(offsets, keys, "inner")
    return out.select(
        *df.columns,
        *[(F.col(f"__local_{k}") + F.col(f"__off_{k}")).alias(k) for k in sums],
    )
