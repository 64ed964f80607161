"""How far the sources of each language differ in their choice of words, in exact arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.terms import term_counts

_CELLS = 1 << 18
_MOST_CELLS = 1 << 23
_PARTS = pa.schema([
    ("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
    ("value", pa.int64()),
])


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, exact for up to 9 * 10**15 words.

    The division goes three digits at a time, so that no product passes 64 bits.
    """
    whole = np.asarray(total, np.int64) + 2 * terms
    quotient, rest = np.divmod(counts + np.int64(2), whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digits
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / (p + q))`` of two shares."""
    return (p - q) ** 2 // (p + q)


def _compare_block(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Partial sums of all pairs of sources, and each source's leading terms, for one block of terms."""
    lang, kept = groups["lang"][0].as_py(), groups["terms"][0].as_py()
    sources = groups["source"].to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    totals = groups["total"].to_numpy()
    terms = terms.sort_by("term") if terms.num_rows else terms
    words = terms["term"].to_pylist()
    counts = np.zeros((len(sources), len(words)), np.int64)
    for column, found in enumerate(terms["sources"]):
        for source in found.as_py():
            counts[place[source["source"]], column] = source["n"]
    rows: list[tuple[str, str, str, int]] = []
    if words:
        p = shares(counts, totals[:, None], kept)
        q = shares(terms["n"].to_numpy(), totals.sum(), kept)
    for i, source in enumerate(sources):
        sums = divergence(p[i + 1 :], p[i]).sum(axis=1).tolist() if words else [0] * (len(sources) - i - 1)
        for other, value in zip(sources[i + 1 :], sums):
            rows += [(source, "pair", other, value), (other, "pair", source, value)]
        if words:
            more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            values = divergence(p[i][more], q[more])
            first = np.lexsort((more, -values))[:top]
            rows += [(source, "term", words[more[k]], int(values[k])) for k in first]
    columns = list(zip(*rows)) if rows else [[]] * 4
    return pa.Table.from_arrays(
        [pa.array(c, f.type) for c, f in zip([[lang] * len(rows), *columns], _PARTS)], schema=_PARTS
    )


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """For every language and source, its distance from each other source and its telling terms.

    A language keeps the terms that at least ``least_documents`` of its documents hold. A term's
    share in a source is its smoothed part of all kept terms there, in billionths. Part ``pair``
    has one row per other source of the language, valued by the summed divergence of all shares;
    part ``term`` has the ``top`` terms that the source uses more than its language does. Rows are
    ranked within source and part by value, then by item. ``documents`` needs ``text``, ``lang``
    and ``source``; nulls there count as empty text. Repeated documents count each time, sources
    without terms are compared too, other columns play no part, and an empty table gives no rows.

    Terms are dealt in blocks to all tasks. A block holds a table of its terms by the sources of
    the language, whose size doesn't depend on how many documents or terms there are.
    """
    counted = term_counts(documents, ["lang", "source"])
    terms = stored(
        counted.groupBy("lang", "term")
        .agg(
            F.sum("n").alias("n"), F.sum("documents").alias("documents"),
            F.collect_list(F.struct("source", "n")).alias("sources"),
        )
        .where(F.col("documents") >= least_documents)
        .drop("documents"),
        "kept-terms",
    )
    totals = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(
        F.sum("s.n").alias("total")
    )
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stored(
        documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")])
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .fillna(0, ["total", "terms"]),
        "source-totals",
    )
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    cells = F.least(F.greatest(4 * F.col("sources") * F.col("sources"), F.lit(_CELLS)), F.lit(_MOST_CELLS))
    blocks = int(sizes.agg(F.max(F.ceil(F.col("sources") * F.col("terms") / cells))).first()[0] or 0) or 1

    def compare(key, terms: pa.Table, groups: pa.Table) -> Iterator[pa.Table]:
        return _compare_block(terms, groups, top)

    parts = (
        terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
        .groupBy("lang", "block")
        .cogroup(
            groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("lang", "block")
        )
        .applyInArrow(compare, "lang string, source string, part string, item string, value bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), F.col("item"))
    )
    return (
        parts.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", rank)
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )
