"""CSV records with quoted line breaks, read from one large file by many tasks.

A task that starts in the middle of a file can't tell whether a line break there ends a record or
belongs to a quoted field. So a first pass counts quotes: an odd number before a block means that
it starts inside a field. A second pass then cuts each block into records, and the pieces of
records that reach over the end of a block are put together.

Quotes must only stand around fields, doubled inside them, as spreadsheets and Spark write them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORDS = pa.schema([
    ("path", pa.string()), ("opened_at", pa.int64()), ("block", pa.int64()), ("is_whole", pa.bool_()),
    ("is_first", pa.bool_()), ("record", pa.string()),
])
_DDL = "path string, opened_at bigint, block bigint, is_whole boolean, is_first boolean, record string"


#: A part of a file: its path, start and size.
Block = tuple[str, int, int]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[Block, pa.Array]]:
    """The lines of a batch, block by block."""
    paths, starts = batch.column(1).dictionary_encode(), batch.column(2).to_numpy()
    files = paths.indices.to_numpy()
    cuts = 1 + np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0))
    for a, b in zip([0, *cuts], [*cuts, len(starts)]):
        if b > a:
            yield (paths.dictionary[files[a]].as_py(), int(starts[a]), batch.column(3)[a].as_py()), batch.column(0).slice(a, b - a)


def _is_odd(lines: pa.Array) -> np.ndarray:
    """Whether the quotes up to the end of each line are odd in number."""
    return np.cumsum(pc.count_substring(lines, '"').to_numpy()) % 2 == 1


def _quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: whether its quotes are odd in number, and whether they are at the end of some line."""
    found: dict[Block, list[bool]] = {}
    for batch in batches:
        for block, lines in _runs(batch):
            state = found.setdefault(block, [False, False])
            odd = _is_odd(lines) ^ state[0]
            state[:] = [bool(odd[-1]), state[1] or bool(odd.any())]
    yield pa.RecordBatch.from_pylist(
        [{"path": p, "block": b, "size": n, "is_odd": o, "was_odd": w} for (p, b, n), (o, w) in found.items()],
        pa.schema([("path", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("is_odd", pa.bool_()),
                   ("was_odd", pa.bool_())]),
    )


def _openings(blocks: Iterable[tuple[str, int, int, bool, bool]]) -> tuple[dict[Block, int | None], set[int]]:
    """Where the record was opened inside which each block starts, if any; and the starts of all blocks with such records."""
    opened: dict[Block, int | None] = {}
    shared: set[int] = set()
    path, since = None, None
    for file, block, size, is_odd, was_odd in sorted(blocks):
        if file != path:
            path, since = file, None
        opened[file, block, size] = since
        starts_inside = since is not None
        if starts_inside:
            shared |= {since, block}
        if starts_inside == is_odd:
            since = None
        elif not starts_inside or was_odd:
            since = block
    return opened, shared


def csv_records(lines: DataFrame) -> DataFrame:
    """Column ``record`` with the text of every CSV record, and ``is_first`` for the first of each file.

    ``lines`` come from :func:`file_lines`. The driver learns two bits per block. Blank records are
    left out.
    """
    found = lines.mapInArrow(_quotes, "path string, block bigint, size bigint, is_odd boolean, was_odd boolean")
    blocks = found.collect()
    opened, shared = _openings(map(tuple, blocks))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Block = ("", -1, 0)
        held: list[str] = []
        inside = starts_inside = seen = False

        def piece() -> pa.RecordBatch:
            """What is open at the end of a block."""
            path, start, _ = block
            since = opened[block] if starts_inside and not seen else start
            row = path, since, start, False, start == 0 and not seen, "\n".join(held)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _RECORDS)], schema=_RECORDS)

        for batch in batches:
            for at, lines in _runs(batch):
                if at != block:
                    if held:
                        yield piece()
                    block, held, seen = at, [], False
                    if at not in opened:
                        raise RuntimeError(f"{at[0]} was split in another way before; set spark.sql.files.minPartitionNum")
                    inside = starts_inside = opened[at] is not None
                odd = _is_odd(lines) ^ inside
                inside = bool(odd[-1])
                ends = np.flatnonzero(~odd)
                texts = lines.to_pylist()
                records = []
                start = 0
                for end in ends.tolist():
                    records.append("\n".join([*held, *texts[start : end + 1]]) if held or end > start else texts[end])
                    held, start = [], end + 1
                held += texts[start:]
                if not records:
                    continue
                n = len(records)
                whole, first, since = np.ones(n, bool), np.zeros(n, bool), np.full(n, at[1])
                if not seen:
                    first[0] = at[1] == 0
                    if starts_inside:
                        whole[0], since[0] = False, opened[at]
                seen = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at[0]]).take(pa.array(np.zeros(n, int))), pa.array(since), pa.array(np.full(n, at[1])),
                     pa.array(whole), pa.array(first), pa.array(records, pa.string())],
                    schema=_RECORDS,
                )
        if held:
            yield piece()

    records = lines.mapInArrow(cut, _DDL).where("is_whole").select("record", "is_first")
    if shared:
        pieces = lines.where(F.col("block").isin(sorted(shared))).mapInArrow(cut, _DDL).where("not is_whole")
        text = F.array_join(F.expr("transform(array_sort(collect_list(struct(block, record))), x -> x.record)"), "\n")
        records = records.unionByName(
            pieces.groupBy("path", "opened_at").agg(text.alias("record"), F.bool_or("is_first").alias("is_first"))
            .select("record", "is_first")
        )
    # Files from Windows end each record with a carriage return.
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")


def steady_session(spark: SparkSession) -> SparkSession:
    """A session in which files are split in the same way each time, however many executors there are."""
    steady = spark.newSession()
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.shuffle.partitions"):
        steady.conf.set(key, spark.conf.get(key))
    parts = spark.conf.get("spark.sql.files.minPartitionNum", None) or spark.sparkContext.defaultParallelism
    steady.conf.set("spark.sql.files.minPartitionNum", str(parts))
    return steady


def file_lines(steady: SparkSession, path: str, pattern: str) -> DataFrame:
    """The lines of all files below ``path`` whose names match ``pattern``, each with the block it is in.

    ``steady`` comes from :func:`steady_session`.
    """
    return (
        steady.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        .text(path)
        .select("value", *[
            F.col(f"_metadata.{field}").alias(name)
            for field, name in (("file_path", "path"), ("file_block_start", "block"), ("file_block_length", "size"))
        ])
    )
