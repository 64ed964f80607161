"""Features of documents that occur in more than one document, found block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import slices

#: Features are hashes of this many bits.
BITS = 48
_COUNTERS = 1 << 19
_BLOCK_FEATURES = 2 << 20
_CHUNK_FEATURES = 1 << 20

#: From texts to the distinct features of each text in ascending order, and how many it has.
Extract = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 48-bit features of every text, sorted, from hashes and the texts they are from."""
    features, sizes = [], np.zeros(n_texts, np.int64)
    for start in range(0, n_texts, 1 << 16):
        own = (owner >= start) & (owner < start + (1 << 16)) if n_texts > 1 << 16 else slice(None)
        keyed = np.unique((owner[own] - start).astype(np.uint64) << np.uint64(BITS) | hashes[own] >> np.uint64(64 - BITS))
        counts = np.bincount((keyed >> np.uint64(BITS)).astype(np.int64), minlength=min(1 << 16, n_texts - start))
        sizes[start : start + (1 << 16)] = counts
        features.append(keyed & np.uint64((1 << BITS) - 1))
    return np.concatenate(features) if features else np.empty(0, np.uint64), sizes


@dataclass
class Frequencies:
    """Upper bounds for how many documents have a feature, in a fixed number of counters."""

    counters: np.ndarray

    def of(self, features: np.ndarray) -> np.ndarray:
        return self.counters[(features & np.uint64(_COUNTERS - 1)).astype(np.int64)]

    @property
    def total(self) -> int:
        return int(self.counters.sum())

    @property
    def common(self) -> int:
        """Features counted more often than this are so common that no task should gather them."""
        return 4096 + 4 * self.total // _COUNTERS


def feature_frequencies(documents: DataFrame, extract: Extract, text: str = "text") -> Frequencies:
    """Counts over all documents. The driver gets half a million counters, whatever the input."""
    parts = 16

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                features = extract(part)[0] & np.uint64(_COUNTERS - 1)
                counters += np.bincount(features.astype(np.int64), minlength=_COUNTERS)
        yield _rows(part=range(parts), counts=[x.tobytes() for x in np.split(counters, parts)])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part bigint, counts binary"
    rows = documents.select(text).mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    counters = np.zeros((parts, _COUNTERS // parts), np.int64)
    for part, counts in rows:
        counters[part] = np.frombuffer(counts, np.int64)
    return Frequencies(counters.ravel())


def recurring_features(
    documents: DataFrame, extract: Extract, frequencies: Frequencies, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document its key, ``n_features`` and ``recurring``: those that other documents have too.

    The incidence matrix of documents and features is cut into blocks of columns by hash, of about
    two million entries each; a task reads one block and keeps the columns with two or more
    entries. What is left returns to its chunk of documents. Features beyond
    ``frequencies.common`` recur anyway and skip the blocks, so no block grows with a hot one.
    ``recurring`` holds ascending 64-bit integers as bytes. Every row gives one row.
    """
    spark = documents.sparkSession
    block_bits = max(8, (frequencies.total // _BLOCK_FEATURES).bit_length())
    counts = spark.sparkContext.broadcast(frequencies)
    schema = "block bigint, chunk string, kind int, owners binary, features binary"

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        features: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            found, size, ids = np.concatenate(features), np.concatenate(sizes), np.concatenate(keys)
            name = f"{ids[0]}-{ids[-1]}-{len(ids)}-{np.bitwise_xor.reduce(found, initial=np.uint64(0))}"
            home = hash_text(name) % (1 << block_bits)
            owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
            hot = counts.value.of(found) > counts.value.common
            rows = [
                (home, name, 0, ids.tobytes(), size.tobytes()),
                (home, name, 1, owner[hot].tobytes(), found[hot].tobytes()),
            ]
            found, owner = found[~hot], owner[~hot]
            block = (found >> np.uint64(BITS - block_bits)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[order], np.arange((1 << block_bits) + 1))
            found, owner = found[order], owner[order]
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = slice(ends[b], ends[b + 1])
                rows.append((b, name, 2, np.diff(owner[own], prepend=0).astype(np.int32).tobytes(), _packed(found[own])))
            for x in (keys, features, sizes):
                x.clear()
            return _rows(**dict(zip(("block", "chunk", "kind", "owners", "features"), zip(*rows))))

        for batch in batches:
            ids = batch.column(0).fill_null(-(1 << 63)).to_numpy()
            done = 0
            for part in slices(batch.column(1)):
                found, size = extract(part)
                keys.append(ids[done : done + len(part)])
                features.append(found)
                sizes.append(size)
                done += len(part)
                if sum(map(len, features)) > _CHUNK_FEATURES:
                    yield chunk()
        if keys:
            yield chunk()

    def keep_shared(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        block = np.uint64(rows[0]["block"]) << np.uint64(BITS - block_bits)
        own = [r for r in rows if r["kind"] == 2]
        found = [_unpacked(r["features"]) for r in own]
        everything = np.sort(np.concatenate(found)) if found else np.empty(0, np.uint64)
        twice = np.unique(everything[1:][everything[1:] == everything[:-1]])
        for row, values in zip(own, found):
            at = np.minimum(np.searchsorted(twice, values), max(len(twice) - 1, 0))
            shared = twice[at] == values if len(twice) else np.zeros(len(values), bool)
            owner = np.cumsum(np.frombuffer(row["owners"], np.int32), dtype=np.int32)
            row["owners"], row["features"] = owner[shared].tobytes(), (values[shared] | block).tobytes()
        kept = [r for r in rows if r["kind"] == 0 or r["features"]]
        return pa.Table.from_batches([_rows(**{k: [r[k] for r in kept] for k in table.column_names})])

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        # Chunks of equal content have equal names; each row is then there as often as the chunk.
        heads = [r for r in rows if r["kind"] == 0]
        ids, size = np.frombuffer(heads[0]["owners"], np.int64), np.frombuffer(heads[0]["features"], np.int64)
        parts = [r for r in rows if r["kind"]]
        owner = np.concatenate([np.frombuffer(r["owners"], np.int32) for r in parts] or [np.empty(0, np.int32)])
        found = np.concatenate([np.frombuffer(r["features"], np.uint64) for r in parts] or [np.empty(0, np.uint64)])
        found, shared = distinct_per_text(found << np.uint64(64 - BITS), owner.astype(np.int64), len(ids))
        ends = np.concatenate([[0], np.cumsum(shared)])
        lists = [found[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        one = pa.table({key: pa.array(ids), "n_features": pa.array(size), "recurring": pa.array(lists, pa.binary())})
        return pa.concat_tables([one] * len(heads))

    return (
        documents.select(key, text).mapInArrow(split, schema)
        .groupBy("block").applyInArrow(keep_shared, schema)
        .groupBy("chunk").applyInArrow(gather, f"{key} bigint, n_features bigint, recurring binary")
        .withColumn(key, F.when(F.col(key) > -(1 << 63), F.col(key)))
    )


def hash_text(text: str) -> int:
    """A hash that is the same in every process."""
    value = 0
    for byte in text.encode():
        value = (value * 1099511628211 + byte) % (1 << 61)
    return value


def _packed(features: np.ndarray) -> bytes:
    """The lower 40 bits of each feature, five bytes each, equal places together."""
    return np.ascontiguousarray(features.view(np.uint8).reshape(-1, 8)[:, :5].T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(5, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :5] = planes.T
    return out.view(np.uint64).ravel()


def _rows(**columns: Iterable) -> pa.RecordBatch:
    types = {
        "part": pa.int64(), "counts": pa.binary(), "block": pa.int64(), "chunk": pa.string(), "kind": pa.int32(),
        "owners": pa.binary(), "features": pa.binary(),
    }
    return pa.RecordBatch.from_arrays([pa.array(list(v), types[k]) for k, v in columns.items()], list(columns))
