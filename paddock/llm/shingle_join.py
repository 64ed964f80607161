"""Near-duplicate documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paddock.llm.components import connected_components
from paddock.llm.recurring import distinct_per_text, feature_frequencies, recurring_features
from paddock.llm.storage import stored
from paddock.llm.texts import text_bytes

_SPACES = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256 + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_shingles(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted hashes, and how many each text has.

    Words are runs of bytes other than ASCII white space, A-Z in lower case. A text of fewer words
    has its whole sequence as one shingle, a text without words none. All words of all texts are
    hashed at once from running sums.
    """
    data, ends = text_bytes(texts)
    solid = ~_SPACES[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = ends[:-1][np.diff(ends) > 0]
    first[edges] = solid[edges]
    last[edges[1:] - 1] = solid[edges[1:] - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_ODD[_LOWER[data]] * _powers(_BASE, len(data)), out=sums[1:])
    word = mixed((sums[stop] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])
    owner = np.searchsorted(ends, start, side="right") - 1
    count = np.bincount(owner, minlength=len(texts)) if len(owner) else np.zeros(len(texts), np.int64)
    room = (np.cumsum(count)[owner] - np.arange(len(word))) if len(owner) else np.empty(0, np.int64)
    begins = (room >= words) | (room == count[owner]) if len(owner) else np.empty(0, bool)
    hashes = np.zeros(len(word), np.uint64)
    for k in range(words):
        there = np.flatnonzero(room > k)
        hashes[there] += word[there + k] * _ODD[256 + k]
    return distinct_per_text(mixed(hashes[begins]), owner[begins], len(texts))


_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if base not in _known or len(_known[base]) < n:
        powers = np.full(max(n, 1 << 19), base, np.uint64)
        powers[0] = 1
        _known[base] = np.multiply.accumulate(powers)
    return _known[base][:n]


def linked(overlap: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (one + other - overlap)


@F.arrow_udf(LongType())
def common_features(one: pa.Array, other: pa.Array) -> pa.Array:
    """How many features two sorted sets have in common."""
    out = []
    for a, b in zip(one, other):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        a, b = (a, b) if len(a) < len(b) else (b, a)
        out.append(int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(a) else 0)
    return pa.array(out, pa.int64())


def near_duplicates(documents: DataFrame, percent: int = 75, words: int = 5, pivots: int = 1) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when ``percent`` of their joint shingles are common; a component has the
    smallest ``doc_id`` that links reach. The overlaps are entries of the product of the incidence
    matrix of documents and shingles with its transpose. It is worked out where it can matter:

    1. Blocks of columns show which shingles recur. A document of which less than ``percent`` does
       can't link and drops out.
    2. Documents with equal sets become one row.
    3. A linked pair shares one of the rarest shingles of both: so many that the others alone fall
       short of ``percent``. In each such column the document with the least text of its own is the
       pivot, and the product's entries of all others with their pivot are worked out exactly.
       Columns whose other documents are then in one component are done; the rest get another
       pivot, up to ``pivots`` times.
    4. Pairs of the same column that are still in different components are compared too, unless
       their sizes or, by the triangle inequality, their distances from the pivot rule them out.
       A pair's first common column bounds its overlap by the shingles from there on.

    So a large group of copies costs an entry per copy, not per pair, and no link is lost. Null and
    empty texts have no shingles and stay alone. Rows that repeat a ``doc_id`` link like others, are
    in one component and give a row each; rows with a null one stay alone, with a null component.
    """
    def extract(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return word_shingles(texts, words)

    frequencies = feature_frequencies(documents, extract)
    counts = documents.sparkSession.sparkContext.broadcast(frequencies)
    shared = F.length("recurring") / 8
    found = stored(
        recurring_features(documents, extract, frequencies).withColumn(
            "recurring", F.when((F.col("n_features") > 0) & (100 * shared >= percent * F.col("n_features")), F.col("recurring"))
        ),
        "document-shingles",
    )
    whole = F.length("recurring") == 8 * F.col("n_features")
    alike = found.where("recurring is not null and doc_id is not null").select(
        "doc_id", "n_features", "recurring",
        F.when(whole, F.md5("recurring")).otherwise(F.concat_ws(" ", "doc_id", "n_features", F.md5("recurring"))).alias("set"),
    )
    sets = stored(
        alike.groupBy("set").agg(
            F.first("n_features").alias("n"), F.first("recurring").alias("features")
        ).withColumn("id", F.monotonically_increasing_id()),
        "shingle-sets",
    )

    @F.arrow_udf("array<bigint>")
    def rarest(features: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for data, n in zip(features, sizes.to_pylist()):
            own = np.frombuffer(data.as_buffer(), np.uint64)
            most = n - -(-percent * n // 100) + 1 - (n - len(own))
            order = np.lexsort((own, counts.value.of(own)))[: max(0, most)]
            out.append(own[order].astype(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    lone = F.col("n") - F.length("features") / 8  # shingles that no other document has
    columns = stored(
        sets.select(
            "id", "n", F.struct((lone / F.col("n")).alias("lone"), "id").alias("rank"), lone.alias("lone"),
            F.posexplode(rarest("features", "n")).alias("at", "column"),
        ).select("id", "n", "rank", (F.col("n") - F.col("lone") - F.col("at")).cast("long").alias("left"), "column"),
        "rarest-shingles",
    )
    # Columns with the same entries say the same; one of them is enough. It has to be the first in the
    # order of ``rarest``, which has the most left in every document: only there ``left`` bounds overlaps.
    mark = F.xxhash64("id")
    entries = columns.join(
        columns.groupBy("column")
        .agg(
            F.count("*").alias("size"), F.bit_xor(mark).alias("one"), F.sum(mark % (1 << 40)).alias("two"),
            F.sum("left").alias("left"),
        )
        .where("size > 1").groupBy("size", "one", "two").agg(F.max_by("column", "left").alias("column")).select("column"),
        "column",
    )

    def product(pairs: DataFrame) -> DataFrame:
        """The overlap of each pair (``a``, ``b``) and the sizes of both."""
        one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("features").alias("f_a"))
        two = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("features").alias("f_b"))
        return pairs.join(one, "a").join(two, "b").select(
            "a", "b", "n_a", "n_b", common_features("f_a", "f_b").alias("overlap")
        )

    links = documents.sparkSession.createDataFrame([], "a bigint, b bigint")
    distance = 1 - F.col("overlap") / (F.col("n_a") + F.col("n_b") - F.col("overlap"))
    for _ in range(pivots):
        pivot = entries.groupBy("column").agg(F.min("rank")["id"].alias("pivot"))
        entries = stored(entries.join(pivot, "column").where("id <> pivot"), "column-entries")
        by_pivot = stored(
            product(entries.select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()), "pivot-overlaps"
        )
        links = links.union(
            by_pivot.where(linked(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
        )
        part = connected_components(links).select("id", F.col("component").alias("part"))
        entries = (
            entries.join(part, "id", "left")
            .join(part.select(F.col("id").alias("pivot"), F.col("part").alias("pivot_part")), "pivot", "left")
            .join(by_pivot.select(F.col("a").alias("id"), F.col("b").alias("pivot"), distance.alias("far")), ["id", "pivot"])
            .select(
                "column", "id", "n", "rank", "left", "far", F.coalesce("part", "id").alias("part"),
                F.coalesce("pivot_part", "pivot").alias("pivot_part"),
            )
        )
        entries = stored(entries, "placed-entries")
        open_columns = entries.groupBy("column").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        entries = entries.join(open_columns.where("low < high").select("column"), "column")
        rest, entries = entries, entries.select("column", "id", "n", "rank", "left")
    rest = stored(rest, "open-entries")
    u, v = rest.where("part <> pivot_part").alias("u"), rest.alias("v")
    close = (
        (F.col("u.column") == F.col("v.column")) & (F.col("u.part") != F.col("v.part"))
        & ((F.col("v.part") == F.col("v.pivot_part")) | (F.col("u.id") < F.col("v.id")))
        & (F.abs(F.col("u.far") - F.col("v.far")) <= 1 - percent / 100 + 1e-9)
        & ((100 + percent) * F.least("u.left", "v.left") >= percent * (F.col("u.n") + F.col("v.n")))
    )
    others = stored(
        product(u.join(v, close).select(F.col("u.id").alias("a"), F.col("v.id").alias("b")).distinct()), "other-overlaps"
    )
    more = others.where(linked(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    members = stored(
        alike.select("doc_id", "set").distinct().join(sets.select("set", "id"), "set").select("doc_id", "id"), "set-members"
    )
    several = members.groupBy("doc_id").agg(F.min("id").alias("a"), F.count("*").alias("sets")).where("sets > 1")
    same = members.join(several, "doc_id").select("a", F.col("id").alias("b"))
    placed = members.join(connected_components(links.union(more).union(same)), "id", "left").select(
        "doc_id", F.coalesce("component", "id").alias("group")
    )
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component"))
    members = placed.join(least, "group").select("doc_id", "component").distinct()
    return found.select("doc_id", F.col("n_features").alias("n_shingles")).join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
