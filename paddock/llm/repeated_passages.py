"""Removal of passages that an earlier document has too, to the byte."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.llm.recurring import (
    BITS, Frequencies, distinct_per_text, feature_frequencies, recurring_features,
)
from paddock.llm.shingle_join import mixed
from paddock.llm.storage import stored
from paddock.llm.suffix_groups import suffix_array
from paddock.llm.texts import slices, text_bytes

_GRAM = 16
_SORTED_BYTES = 1 << 18
_REMEMBERED = 100_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the 16 bytes from each position on."""
    word = np.empty(len(data) - 7, np.uint64)
    for k in range(8):
        part = np.ascontiguousarray(data[k : k + (len(data) - k) // 8 * 8]).view(np.uint64)
        word[k::8] = part[: len(word[k::8])]
    return mixed(word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (word[8:] + np.uint64(0x632BE59BD9B4E019))) >> np.uint64(1)


def anchored_runs(
    data: np.ndarray, ends: np.ndarray, length: int, frequencies: Frequencies | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts that share an anchor: first and last start, anchor, and text.

    The anchor of a window of ``length`` bytes is the least hash of its 16-byte pieces, common ones
    last. It depends on the window's bytes alone, so equal windows have equal anchors wherever
    they are.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    best = gram_hashes(data)
    if frequencies is not None:
        common = frequencies.of(best >> np.uint64(64 - BITS)) > frequencies.common
        best |= common.astype(np.uint64) << np.uint64(63)
    span, need = 1, length - _GRAM + 1
    while span * 2 <= need:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < need:
        best = np.minimum(best[: span - need], best[need - span :])
    starts = np.arange(len(best))
    owner = np.searchsorted(ends, starts, side="right") - 1
    inside = starts + length <= ends[owner + 1]
    starts, owner, best = starts[inside], owner[inside], best[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (best[1:] != best[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return starts[first], starts[last], best[first], owner[first]


def first_owners(pieces: list[bytes], owners: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Per piece, runs of window starts and the least owner of any piece with the same window.

    All pieces are sorted as one text. Windows with equal bytes are then neighbours.
    """
    sizes = np.array([len(p) for p in pieces])
    offset = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.zeros(offset[-1] + length, np.int16)
    for piece, at in zip(pieces, offset.tolist()):
        text[at : at + len(piece)] = np.frombuffer(piece, np.uint8).astype(np.int16) + 1
    order = np.array(suffix_array(text[: offset[-1]].tolist()))
    owner = np.searchsorted(offset, order, side="right") - 1
    whole = order + length <= offset[owner] + sizes[owner]
    order, owner = order[whole], owner[whole]
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in range(length):
        same &= text[order[1:] + k] == text[order[:-1] + k]
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    least = np.minimum.reduceat(np.array(owners, np.int64)[owner], first)
    at = np.empty(len(text), np.int64)
    at[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    out = []
    for start, size in zip(offset.tolist(), sizes.tolist()):
        own = at[start : start + size - length + 1]
        cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        out.append(list(zip(cuts.tolist(), [*(cuts[1:] - 1).tolist(), len(own) - 1], own[cuts].tolist())))
    return out


def _piece_rows(**columns: Sequence) -> pa.RecordBatch:
    """Rows of places or pieces; columns that aren't given are null."""
    names = ("mark", "row", "id", "start", "anchor", "least", "most", "piece")
    types = [pa.binary() if name == "piece" else pa.int64() for name in names]
    size = len(columns["mark"])
    return pa.RecordBatch.from_arrays([
        pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in zip(names, types)
    ], list(names))


def _span_rows(mark: np.ndarray, first: np.ndarray, last: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """A row per mark with its spans; spans of one mark are neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]])) if len(mark) else np.empty(0, np.int64)
    spans = pa.StructArray.from_arrays([pa.array(c) for c in (first, last, owner)], ["first", "last", "owner"])
    offsets = pa.array(np.append(starts, len(mark)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(mark[starts]), pa.ListArray.from_arrays(offsets, spans)], ["mark", "spans"])


def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by their first column, cut only where its value changes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if waiting and (cut or waiting[-1].column(0)[-1].as_py() != keys[-1]):
            yield pa.concat_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield batch.slice(0, cut)
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.concat_batches(waiting)


def _shared_prefix(one: bytes, other: bytes) -> int:
    n = min(len(one), len(other))
    differ = int.from_bytes(one[:n]) ^ int.from_bytes(other[:n])
    return n - (differ.bit_length() + 7) // 8


def _longest_shared(texts: list[bytes]) -> list[int]:
    """For each text the longest beginning that it shares with another one."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    out = [0] * len(texts)
    for i, j in zip(order, order[1:]):
        n = _shared_prefix(texts[i], texts[j])
        out[i], out[j] = max(out[i], n), max(out[j], n)
    return out


def shared_parts(anchors: list[int], pieces: list[bytes]) -> list[tuple[int, int]]:
    """Where the part of each piece lies that can occur in another piece of its anchor.

    Equal windows have their anchor at the same place, so they end where the pieces, laid upon each
    other at the anchor, begin to differ. Pieces of one anchor must be neighbours. If a piece has
    its anchor more than once, the pieces of that anchor are left whole.
    """
    offset = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    anchor = np.array(anchors, np.int64).view(np.uint64) & np.uint64((1 << 63) - 1)
    hashes = gram_hashes(np.frombuffer(b"".join(pieces), np.uint8))
    at = np.flatnonzero(hashes == np.repeat(anchor, np.diff(offset))[: len(hashes)])
    owner = np.searchsorted(offset, at, side="right") - 1
    at, owner = at[at + _GRAM <= offset[owner + 1]], owner[at + _GRAM <= offset[owner + 1]]
    times = np.bincount(owner, minlength=len(pieces))
    place = np.zeros(len(pieces), np.int64)
    place[owner] = at - offset[owner]
    places, once = place.tolist(), (times == 1).tolist()
    out = [(0, len(p)) for p in pieces]
    start = 0
    while start < len(pieces):
        stop = start
        while stop < len(pieces) and anchors[stop] == anchors[start]:
            stop += 1
        if all(once[start:stop]):
            after = _longest_shared([p[g:] for p, g in zip(pieces[start:stop], places[start:stop])])
            before = _longest_shared([p[:g][::-1] for p, g in zip(pieces[start:stop], places[start:stop])])
            for k, right, left in zip(range(start, stop), after, before):
                out[k] = (places[k] - left, places[k] + right)
        start = stop
    return out


def without_repeats(documents: DataFrame, length: int = 50, keep: Sequence[str] = ()) -> DataFrame:
    """What is left of each text without bytes that a document of smaller ``doc_id`` has too.

    A byte goes if any string of ``length`` bytes over it also starts in such a document. Strings
    are judged on the input and never cross documents. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes in order, which
    may cut a character) and ``new_text``, the same without cut characters; columns named in ``keep``
    stay. Null texts are empty. A null id comes before all others; rows of equal
    id take nothing from each other; every row gives one row.

    1. Blocks of anchors show which recur; other windows can't be repeated.
    2. Whole copies of an earlier text need no further look.
    3. Windows around recurring anchors travel as short pieces, equal ones as one with the least id.
       Where pieces of an anchor differ in that id, suffix sorting finds the windows they share;
       ends that no other piece can share are cut off before.
    4. Spans with an earlier owner return to their documents.
    """
    session = documents.sparkSession
    texts = documents.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "text", F.xxhash64("doc_id", "text").alias("row")
    )

    def extractor(counts: object) -> Callable:
        def anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            _, _, anchor, owner = anchored_runs(*text_bytes(column), length, counts and counts.value)
            return distinct_per_text(anchor, owner, len(column))

        return anchors

    frequencies = feature_frequencies(texts, extractor(None))
    counts = session.sparkContext.broadcast(frequencies)
    size = F.octet_length("text").cast("long")
    whole = texts.where(size >= length).select("row", "id", size.alias("size"), F.md5("text").alias("copy"))
    first = whole.groupBy("copy").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    copies = stored(
        whole.join(first, "copy").where("id > least").select("row", "size").distinct(), "whole-copies"
    )
    recurring = (
        recurring_features(texts, extractor(counts), frequencies, "row").where(F.length("recurring") > 0)
        .groupBy("row").agg(F.first("recurring").alias("recurring"))
        .join(copies, "row", "left_anti")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per place with its piece's mark, and a row per different piece with its ids."""
        known: dict[int, list] = {}

        def pieces() -> pa.RecordBatch:
            anchor, least, most, piece = zip(*known.values())
            out = _piece_rows(
                mark=np.array(list(known), np.uint64).view(np.int64), anchor=np.array(anchor, np.int64),
                least=least, most=most, piece=piece,
            )
            known.clear()
            return out

        for batch in batches:
            done = 0
            for part in slices(batch.column(2)):
                data, ends = text_bytes(part)
                own = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(3).slice(done, len(part))]
                row, ids = (batch.column(k).slice(done, len(part)).to_numpy() for k in (0, 1))
                done += len(part)
                first, last, anchor, owner = anchored_runs(data, ends, length, counts.value)
                short, edges = anchor >> np.uint64(64 - BITS), np.searchsorted(owner, np.arange(len(part) + 1))
                shared = np.concatenate([
                    np.isin(short[a:b], found) for found, a, b in zip(own, edges[:-1], edges[1:])
                ])
                first, last, anchor, owner = first[shared], last[shared], anchor[shared], owner[shared]
                whole, marks = data.tobytes(), []
                places = zip(first.tolist(), (last + length).tolist(), anchor.view(np.int64).tolist(), ids[owner].tolist())
                for a, b, near, doc in places:
                    piece = whole[a:b]
                    mark = xxhash.xxh3_64_intdigest(piece)
                    marks.append(mark)
                    entry = known.get(mark)
                    if entry is None:
                        known[mark] = [near, doc, doc, piece]
                    elif doc < entry[1]:
                        entry[1] = doc
                    elif doc > entry[2]:
                        entry[2] = doc
                yield _piece_rows(
                    mark=np.array(marks, np.uint64).view(np.int64), row=row[owner], id=ids[owner],
                    start=first - ends[owner],
                )
                if len(known) > _REMEMBERED:
                    yield pieces()
        if known:
            yield pieces()

    found = stored(
        texts.join(recurring, "row").select("row", "id", "text", "recurring").mapInArrow(
            cut, "mark bigint, row bigint, id bigint, start bigint, anchor bigint, least bigint, most bigint, piece binary"
        ),
        "recurring-pieces",
    )
    # Tasks have combined their pieces, so a common one is a row per task here. Grouping keeps the
    # partitions by anchor, which the comparison needs too: pieces are shuffled once.
    distinct = (
        found.where("piece is not null").select("anchor", "mark", "least", "most", "piece").repartition("anchor")
        .groupBy("anchor", "mark").agg(
            F.min("least").alias("least"), F.max("most").alias("most"), F.first("piece").alias("piece")
        )
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of each piece with their first owner; only anchors with several owners need a look at bytes."""
        waiting: list[tuple] = []
        size = 0

        def result() -> pa.RecordBatch:
            parts = shared_parts([x[0] for x in waiting], [x[4] for x in waiting])
            least: dict[bytes, int] = {}
            kinds = defaultdict(set)
            for x, (a, b) in zip(waiting, parts):
                if b - a >= length:
                    part = x[4][a:b]
                    least[part] = min(x[2], least.get(part, x[2]))
                    kinds[x[0]].add(part)
            found = {p: [(0, len(p) - length, o)] for p, o in least.items()}
            unlike = sorted(set().union(*(own for own in kinds.values() if len(own) > 1)))
            if unlike:
                found.update(zip(unlike, first_owners(unlike, [least[p] for p in unlike], length)))
            rows = []
            for (_, mark, owner, most, piece), (a, b) in zip(waiting, parts):
                end = len(piece) - length
                runs = [(0, end, owner)]
                if b - a >= length:
                    runs = [(a + i, a + j, o) for i, j, o in found[piece[a:b]]]
                    if a:
                        runs.append((0, a - 1, owner))
                    if b - length < end:
                        runs.append((b - length + 1, end, owner))
                rows += [(mark, *run) for run in runs if run[2] < most]
            return _span_rows(*(np.array(c, np.int64) for c in (zip(*rows) if rows else ((),) * 4)))

        for table in whole_groups(batches):
            anchor, mark, least, most = (table.column(k).to_numpy() for k in range(4))
            starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            several = np.minimum.reduceat(least, starts) < np.maximum.reduceat(least, starts)
            several = np.repeat(several, np.diff(np.append(starts, len(anchor))))
            last = pc.binary_length(table.column(4)).to_numpy().astype(np.int64) - length
            plain = ~several & (least < most)
            yield _span_rows(mark[plain], np.zeros(plain.sum(), np.int64), last[plain], least[plain])
            for row in zip(*(c.to_pylist() for c in table.filter(pa.array(several)).columns)):
                if size > _SORTED_BYTES and row[0] != waiting[-1][0]:
                    yield result()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield result()

    owners = distinct.sortWithinPartitions("anchor", "mark").mapInArrow(
        compare, "mark bigint, spans array<struct<first: bigint, last: bigint, owner: bigint>>"
    )
    earlier = F.filter("spans", lambda s: s["owner"] < F.col("id"))
    repeated = (
        found.where("row is not null").select("row", "id", "start", "mark").join(owners, "mark")
        .select("row", F.transform(
            earlier, lambda s: F.struct((F.col("start") + s["first"]).alias("a"), (F.col("start") + s["last"] + length).alias("b"))
        ).alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    # Written before the texts are shuffled again, so that pieces and texts don't fill the disk together.
    removed = stored(
        repeated.union(copies.select("row", F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b"))))),
        "repeated-spans",
    )

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(*batch.columns[:2]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    first, last = spans.values.flatten()
                    np.add.at(change, first.to_numpy(), 1)
                    np.add.at(change, last.to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                left = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), runs, left, left.decode(errors="ignore")))
            types = [pa.int64()] * 3 + [pa.binary(), pa.string()]
            made = [pa.array(c, t) for c, t in zip(zip(*out) if out else ((),) * 5, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *made], schema.names)

    kept = documents.select("doc_id", *keep, F.xxhash64("doc_id", "text").alias("__row"), F.col("text").alias("__text"))
    rows = kept.join(removed.withColumnsRenamed({"row": "__row", "spans": "__spans"}), "__row", "left").select(
        "__text", "__spans", "doc_id", *keep
    )
    schema = StructType(rows.schema.fields[2:])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, "long")
    schema.add("kept", "binary").add("new_text", "string")
    return rows.mapInArrow(apply, schema)
