"""Counting the terms of documents: letters in a row, told apart from everything else by one byte table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each byte becomes: A-Z in lower case, a-z and all bytes of non-ASCII letters as they are, the rest a blank.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_PART_BYTES = 1 << 20
_HELD_TERMS = 200_000


def _parts(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of about 1 MB that end at blanks, so that few terms exist at a time."""
    start = 0
    while len(data) - start > _PART_BYTES:
        end = data.find(b" ", start + _PART_BYTES)
        if end < 0:
            break
        yield data[start:end]
        start = end
    yield data[start:]


def document_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text."""
    found: Counter[bytes] = Counter()
    for part in _parts(text.translate(LETTERS)):
        found.update(part.split())
    return found


def term_counts(documents: DataFrame, by: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Occurrences of every term, and the documents that hold it, per group of ``by``.

    Terms are runs of ASCII letters and non-ASCII characters; only A-Z are lower-cased. ``by``
    names string columns; nulls there and null texts count as empty. Returns the columns of ``by``,
    ``term``, ``n`` and ``documents``. Each task adds up its documents before the shuffle, and rows
    are dealt by term (and the first column of ``by``), so a group with most documents is no
    burden on one task. Empty texts and tables give no rows.
    """
    keys = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in by]
    rows = documents.select(*keys, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("__text"))
    schema = pa.schema([*((c, pa.string()) for c in by), ("term", pa.string()), ("n", pa.int64()),
                        ("documents", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            groups = zip(*(c.to_pylist() for c in batch.columns[:-1])) if by else iter(lambda: (), None)
            for group, value in zip(groups, batch.column(len(by))):
                if group not in held:
                    held[group] = Counter(), Counter()
                occurrences, holders = held[group]
                before = len(occurrences)
                found = document_terms(value.as_py())
                occurrences.update(found)
                holders.update(found.keys())
                size += len(occurrences) - before
                if size > _HELD_TERMS:
                    yield from _rows(held, schema)
                    held, size = {}, 0
        yield from _rows(held, schema)

    fields = "".join(f"`{c}` string, " for c in by)
    counted = rows.mapInArrow(count, f"{fields}term string, n bigint, documents bigint")
    return (
        counted.repartition(*by[:1], "term")
        .groupBy(*by, "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )


def _rows(held: dict[tuple, tuple[Counter, Counter]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for group, (occurrences, holders) in held.items():
        if occurrences:
            terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array([g] * len(terms), pa.string()) for g in group), terms,
                    pa.array(occurrences.values(), pa.int64()),
                    pa.array((holders[t] for t in occurrences), pa.int64()),
                ],
                schema=schema,
            )
