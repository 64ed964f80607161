"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "doc_id bigint, piece int, piece_start bigint, n_tokens bigint, sequence_id bigint, "
    "sequence_start bigint, sequence_length bigint"
)


def fill_sequences(
    lengths: np.ndarray, capacities: Sequence[int], costs: Sequence[float] | None = None
) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for pieces of the given lengths: (capacity, [(length, how many), ...]) each.

    Every sequence starts with the longest piece left. Each permitted capacity that holds it is
    filled on trial, every gap taking the longest piece that fits; the capacity with the least
    cost per token packed is opened (ties: the larger). At the end each sequence shrinks to the
    shortest permitted capacity that holds its contents. Costs default to the capacities.
    """
    cost = dict(zip(capacities, costs or capacities))
    sizes = sorted(cost, reverse=True)
    left = np.bincount(lengths, minlength=sizes[0] + 1).tolist()
    below = [max(0, n - 1) for n in range(len(left))]  # nothing is left between a length and this

    def longest(most: int) -> int:
        """The longest length up to ``most`` of which a piece is left; 0 if none."""
        at = most
        while at and not left[at]:
            at = below[at]
        while most > at:
            below[most], most = at, below[most]
        return at

    def fill(capacity: int) -> tuple[int, list[tuple[int, int]]]:
        gap, taken = capacity, []
        length = longest(gap)
        while length:
            n = min(left[length], gap // length)
            taken.append((length, n))
            gap -= n * length
            length = longest(min(gap, length - 1))
        return capacity - gap, taken

    out = []
    while first := longest(sizes[0]):
        used, taken = min(
            ((*fill(c), c) for c in sizes if c >= first), key=lambda x: cost[x[2]] / x[0]
        )[:2]
        for length, n in taken:
            left[length] -= n
        out.append((min(c for c in sizes if c >= used), taken))
    return out


def pack_documents(
    lengths: DataFrame, capacities: Sequence[int], costs: Sequence[float] | None = None
) -> DataFrame:
    """Where each piece of each document goes; ``lengths`` has ``doc_id`` and ``n_tokens``.

    Documents longer than the largest capacity are cut into pieces of that capacity and a rest.
    Returns ``doc_id``, ``piece`` (from 0), ``piece_start`` and ``n_tokens`` (the piece's place in
    its document), ``sequence_id``, ``sequence_start`` (its place in the sequence) and
    ``sequence_length`` (the permitted length of that sequence). Null, zero and negative lengths
    need no room and give no row; repeated rows are packed each time; a null ``doc_id`` is kept.

    Pieces are dealt evenly over the session's shuffle partitions and each partition packs its
    own, so a task holds a few integers per piece and only its last sequences are partly filled.
    """
    largest = max(capacities)
    pieces = (
        lengths.select("doc_id", F.col("n_tokens").cast("long").alias("__all"))
        .where("__all > 0")
        .select(
            "doc_id", "__all",
            F.explode(F.sequence(F.lit(0), ((F.col("__all") - 1) / largest).cast("int"))).alias("piece"),
        )
        .select(
            "doc_id", "piece", (F.col("piece").cast("long") * largest).alias("piece_start"),
            F.least(F.lit(largest), F.col("__all") - F.col("piece").cast("long") * largest)
            .cast("long").alias("n_tokens"),
        )
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        if not sum(b.num_rows for b in got):
            return
        table = pa.Table.from_batches(got).sort_by(
            [("n_tokens", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        size = table["n_tokens"].to_numpy()
        next_of = np.searchsorted(size, np.arange(largest + 1)).tolist()
        sequence, start, length = (np.empty(len(size), np.int64) for _ in range(3))
        first_id = TaskContext.get().partitionId() << 33
        for k, (capacity, taken) in enumerate(fill_sequences(size, capacities, costs)):
            used = 0
            for tokens, n in taken:
                rows = slice(next_of[tokens], next_of[tokens] + n)
                next_of[tokens] += n
                start[rows] = used + tokens * np.arange(n)
                used += tokens * n
                sequence[rows], length[rows] = first_id + k, capacity
        for name, values in (
            ("sequence_id", sequence), ("sequence_start", start), ("sequence_length", length),
        ):
            table = table.append_column(name, pa.array(values))
        yield from table.combine_chunks().to_batches(100_000)

    return pieces.repartition("doc_id", "piece").mapInArrow(pack, SCHEMA)
