"""Rows in a global order in which every row sees the one that follows it."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OVERSAMPLING = 20


def in_order(df: DataFrame, key: Column, ties: list[Column], wrap: bool = False) -> DataFrame:
    """``df`` sorted in blocks by ``key``, each block ending with the first row of the next.

    Adds ``__block`` and ``__ahead``; rows with ``__ahead`` are such copies, and each row is in
    one block without it. With ``wrap`` the last block ends with the first row of all. A task
    reads whole blocks in order. Keys must not be null; rows of equal key stay together and are
    sorted by ``ties``. Blocks start at keys from a sample spread by hash, so that they are about
    even and the same on every run; at most 4,096 blocks are made, which tasks can stream.
    """
    spark = df.sparkSession
    blocks = min(4096, 3 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = df.select(key.alias("k"))
    sample = sorted(
        r[0] for r in keys.orderBy(F.xxhash64("k"), "k").limit(blocks * _OVERSAMPLING).collect()
    )
    starts = sorted(set(sample[_OVERSAMPLING::_OVERSAMPLING]))
    first = keys.agg(F.min("k")).first()[0] if wrap else None

    @F.arrow_udf("array<int>")
    def places(values: pa.Array) -> pa.Array:
        out = []
        for value in values.to_pylist():
            block = bisect_right(starts, value)
            own = [2 * block]
            if block and starts[block - 1] == value:
                own.append(2 * block - 1)
            if wrap and value == first:
                own.append(2 * len(starts) + 1)
            out.append(own)
        return pa.array(out, pa.list_(pa.int32()))

    return (
        df.withColumn("__key", key)
        .withColumn("__place", F.explode(places("__key")))
        .repartition(F.shiftright("__place", 1))
        .sortWithinPartitions("__place", "__key", *ties)
        .select(
            *[df[c] for c in df.columns],
            F.shiftright("__place", 1).alias("__block"),
            (F.col("__place") % 2 == 1).alias("__ahead"),
        )
    )
