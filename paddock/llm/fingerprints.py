"""Fingerprints of documents from their least probable byte windows."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import slices, text_bytes

WINDOW = 16
#: A window's entropy level is its number of equal byte pairs: none in the most varied windows.
LEVELS = WINDOW * (WINDOW - 1) // 2 + 1
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
NEIGHBOURS = 3
_SPACES = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entropy level and hash of each byte window, and the text that it is from.

    Windows start where a word starts, so text inserted or deleted elsewhere leaves them alone. In
    words longer than a window, such as text written without spaces, more start at places that the
    bytes around them choose, so that every byte is in a window. A window at the end of a text is padded with zeros; a text without words has one empty window.
    """
    data, ends = text_bytes(texts)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    space = _SPACES[data]
    begins = ~space
    begins[1:] &= space[:-1]
    opening = ends[:-1][np.diff(ends) > 0]
    begins[opening] = ~space[opening]
    finishes = ~space
    finishes[:-1] &= space[1:]
    closing = ends[1:][np.diff(ends) > 0] - 1
    finishes[closing] = ~space[closing]
    begins[_inner_starts(padded, ends, np.flatnonzero(begins), np.flatnonzero(finishes) + 1)] = True
    start = np.flatnonzero(begins)
    owner = np.searchsorted(ends, start, side="right") - 1
    wordless = np.setdiff1d(np.arange(len(texts)), owner)
    at = np.argsort(np.concatenate([owner, wordless]), kind="stable")
    start = np.concatenate([start, ends[wordless]])[at]
    owner = np.concatenate([owner, wordless])[at]
    window, mixed = _read(padded, start, ends[owner + 1] - start)
    column = np.ascontiguousarray(window.T)
    level = np.zeros(len(window), np.uint8)
    for lag in range(1, WINDOW):
        for k in range(WINDOW - lag):
            level += column[k] == column[k + lag]
    return level, mixed, owner


def _read(padded: np.ndarray, start: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows at ``start``, with zeros beyond ``room`` bytes, and their hashes."""
    window = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    short = np.flatnonzero(room < WINDOW)
    window[short] *= np.arange(WINDOW) < room[short, None]
    part = window.view(np.uint64)
    mixed = np.full(len(part), 0x9E3779B97F4A7C15, np.uint64)
    for k in range(part.shape[1]):
        mixed = (mixed ^ part[:, k]) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    return window, mixed


def _inner_starts(padded: np.ndarray, ends: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Where windows start inside words longer than a window.

    Of every ``WINDOW`` places in a row the one with the least hash is taken, so two neighbours
    are never farther apart than a window. Where text repeats itself, a place a window is enough.
    """
    long = stop - first > WINDOW
    size = (stop - first)[long] - 1
    if not len(size):
        return np.empty(0, np.int64)
    at = np.repeat(first[long] + 1 - (np.cumsum(size) - size), size) + np.arange(size.sum())
    mixed = _read(padded, at, ends[np.searchsorted(ends, at, side="right")] - at)[1]
    n = len(at) - WINDOW + 1
    least, pick = mixed[:n].copy(), np.arange(n)
    for k in range(1, WINDOW):
        lower = mixed[k : k + n] < least
        pick[lower] = np.flatnonzero(lower) + k
        np.minimum(least, mixed[k : k + n], out=least)
    pick = np.unique(pick[at[WINDOW - 1 :] - at[:n] == WINDOW - 1])
    place, mixed = at[pick], mixed[pick]
    again = np.zeros(len(pick), bool)
    again[1:] = (np.diff(place) < WINDOW) & (mixed[1:] == mixed[:-1])
    origin = np.maximum.accumulate(np.where(again, 0, np.arange(len(pick))))
    step = (place - place[origin]) // WINDOW
    again[1:] &= step[1:] == step[:-1]
    return place[~again]


def entropy_counts(documents: DataFrame) -> np.ndarray:
    """How many byte windows of all documents have each entropy level (collision entropy)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found += np.bincount(_windows(part)[0], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(found)], ["level", "n"])

    rows = (
        documents.select("text").mapInArrow(count, "level bigint, n bigint")
        .groupBy("level").agg(F.sum("n")).collect()
    )
    counts = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        counts[level] = n
    return counts


def fingerprints(texts: pa.Array, counts: np.ndarray) -> list[str]:
    """A fingerprint of each text: its number of features and a chain of Bloom filters.

    Windows rank by how improbable their entropy is under ``counts`` (ties by hash). A window is
    a feature if no better one lies within the next or previous few. Each filter of 2048 bits
    takes 160 features in text order; equal texts get equal fingerprints. Null equals empty.
    """
    rarity = np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64)
    out: list[str] = []
    for part in slices(texts):
        level, mixed, owner = _windows(part)
        rank = (rarity[level] << np.uint64(56)) | (mixed >> np.uint64(8))
        best = np.ones(len(rank), bool)
        for k in range(1, NEIGHBOURS):
            together = owner[k:] == owner[:-k]
            best[:-k] &= ~together | (rank[:-k] <= rank[k:])
            best[k:] &= ~together | (rank[k:] <= rank[:-k])
        owner, mixed = owner[best], mixed[best]
        features = np.bincount(owner, minlength=len(part))
        first = np.cumsum(features) - features
        chain = np.maximum(1, -(-features // FILTER_FEATURES))
        offset = np.cumsum(chain) - chain
        filters = offset[owner] + (np.arange(len(owner)) - first[owner]) // FILTER_FEATURES
        bits = np.zeros((int(chain.sum()), FILTER_BITS), np.uint8)
        for k in range(HASHES):
            bits[filters, ((mixed >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
        packed = np.packbits(bits, axis=1)
        out += [
            f"{n}:{base64.b64encode(packed[a : a + c].tobytes()).decode()}"
            for n, a, c in zip(features.tolist(), offset.tolist(), chain.tolist())
        ]
    return out


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 (no more than by chance) to 1.

    Each filter of the shorter chain is held against all of the other. Common bits count from
    what chance gives two filters so full up to all bits of the emptier one; the best match
    counts, by the filter's share of the features.
    """
    if one == other:
        return 1.0
    (n, a), (m, b) = ((int(x[0]), x[1]) for x in (one.split(":"), other.split(":")))
    size = FILTER_BITS // 8
    a, b = (
        [int.from_bytes(x[k : k + size]) for k in range(0, len(x), size)] for x in map(base64.b64decode, (a, b))
    )
    if (len(a), n) > (len(b), m):
        n, a, b = m, b, a
    in_b = [x.bit_count() for x in b]
    total = 0.0
    for k, bits in enumerate(a):
        own, best = bits.bit_count(), 0.0
        for other_bits, others in zip(b, in_b):
            chance, most = own * others / FILTER_BITS, min(own, others)
            common = (bits & other_bits).bit_count()
            if common > chance:
                best = max(best, (common - chance) / (most - chance))
        total += best * min(FILTER_FEATURES, n - k * FILTER_FEATURES)
    return min(1.0, total / max(n, 1))
