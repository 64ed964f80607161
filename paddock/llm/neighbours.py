"""Approximate nearest neighbours from balanced posting lists."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

_PART = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class ListGraph:
    """Centroids of posting lists, and links between near ones to walk along."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest lists found for each row, nearest first, and squared distances.

        Every row walks the graph at once: the nearest list not yet visited is opened and its
        links join the row's candidates, until none of the best ``width`` is left to visit.
        """
        width = min(width, len(self.centroids))
        found = np.broadcast_to(self.entries, (len(x), len(self.entries))).copy()
        far = 2 - 2 * x @ self.centroids[self.entries].T
        visited = np.zeros((len(x), len(self.centroids)), bool)
        known = np.zeros_like(visited)
        known[:, self.entries] = True
        at = np.arange(len(x))
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
            fresh = ~visited[at[:, None], found] & np.isfinite(far)
            active = fresh.any(axis=1)
            if not active.any():
                return found, np.maximum(far, 0)
            here = found[at, fresh.argmax(axis=1)]
            visited[at[active], here[active]] = True
            new = self.links[here]
            gap = 2 - 2 * np.einsum("nd,nkd->nk", x, self.centroids[new])
            gap[known[at[:, None], new] | ~active[:, None]] = np.inf
            known[at[:, None], new] = True
            found, far = np.hstack([found, new]), np.hstack([far, gap])

    def ranked(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All lists for each row, nearest first, and squared distances."""
        far = np.maximum(2 - 2 * x @ self.centroids.T, 0)
        order = np.argsort(far, axis=1, kind="stable")
        return order, np.take_along_axis(far, order, 1)


def fit_lists(sample: np.ndarray, lists: int, rounds: int = 12, degree: int = 12, seed: int = 0) -> ListGraph:
    """Balanced k-means over unit vectors, then a graph of near centroids.

    A list that has more than its share looks farther away in the next round, which evens out
    the sizes. Each centroid links to its nearest ones and to a few random ones.
    """
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    burden = np.zeros(len(centres))
    for _ in range(rounds):
        home = np.concatenate([
            (2 - 2 * part @ centres.T + burden).argmin(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)
        ])
        size = np.bincount(home, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, home, sample)
        lost = np.linalg.norm(total, axis=1) < 1e-9
        total[lost] = sample[random.choice(len(sample), lost.sum())]
        centres = total / np.linalg.norm(total, axis=1, keepdims=True)
        burden += 0.02 * np.log((size + 1) / (len(sample) / len(centres) + 1))
    near = np.concatenate([
        np.argsort(-part @ centres.T, axis=1)[:, 1 : degree + 1] for part in np.array_split(centres, len(centres) // 1024 + 1)
    ])
    far = random.integers(0, len(centres), (len(centres), degree // 3))
    entries = random.choice(len(centres), min(16, len(centres)), replace=False)
    return ListGraph(centres, np.hstack([near, far]), entries)


def lists_to_read(
    places: np.ndarray, ratios: np.ndarray, recall: float, probes: int, reach: float
) -> tuple[int, float]:
    """``probes`` and ``reach``, raised as far as ``recall`` of the true neighbours need it.

    ``places`` has the turn (from 0) at which a query comes to the first list with each neighbour,
    ``ratios`` that list's squared distance over the least. The eight nearest lists are always read.
    """
    if not len(places):
        return probes, reach
    near = (ratios <= reach) | (places < 8)
    if near.mean() < recall:
        near, reach = np.ones(len(places), bool), float("inf")
    turns = np.sort(np.where(near, places, np.iinfo(np.int64).max))
    return max(probes, int(turns[int(np.ceil(recall * len(turns))) - 1]) + 1), reach


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    list_size: int = 256,
    most_lists: int = 8192,
    sample_size: int = 50_000,
    copies: int = 3,
    near_border: float = 1.2,
    probes: int = 80,
    reach: float = 2.5,
    recall: float = 0.95,
    trials: int = 256,
) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query, from all vectors but itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks queries. Every vector goes to
    the list of its nearest centroid, and to up to ``copies`` lists in all if it lies near their
    border (squared distance at most ``near_border`` times the least). A query reads its eight
    nearest lists and those within ``reach`` times the squared distance of the first, up to
    ``probes``. Both are raised until ``trials`` of the queries, compared with all vectors, find
    ``recall`` of their true neighbours, so more lists are read where there are more. Centroids are fitted on at most ``sample_size`` vectors, one per ``list_size``
    vectors up to ``most_lists``; they alone are held in memory by every task. Cosines are computed in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors without a direction, without an id, or of another length than most take no part. Equal
    vectors are searched once, with the smallest ``k + 1`` ids of each, which is all that a result
    can hold. Repeated rows count once. Long lists are split over tasks, so none is cut.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    )
    shape = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if shape is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == shape["n"])
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(
        rows.groupBy("embedding", "vec_id").agg(F.max("asks").alias("asks"))
        .select("embedding", "vec_id", F.row_number().over(by_vector).alias("turn"))
        .where(F.col("turn") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    asked = rows.where("asks").select("embedding").distinct()
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("embedding"), "ids").limit(sample_size).select("embedding").toArrow()
    points = _unit(_matrix(sample["embedding"].combine_chunks()))
    graph = spark.sparkContext.broadcast(fit_lists(points, max(1, min(most_lists, n // list_size))))

    def homes(x: np.ndarray) -> list[np.ndarray]:
        found, far = graph.value.nearest(x, max(copies, 8))
        keep = far <= near_border * far[:, :1] + 1e-12
        keep[:, 0] = True
        return [row[ok][:copies] for row, ok in zip(found, keep)]

    trial = asked.orderBy(F.xxhash64("embedding"), "embedding").limit(trials).toArrow()["embedding"].combine_chunks()
    places, ratios = [], []
    if len(trial):
        tried = _unit(_matrix(trial))
        order, far = graph.value.ranked(tried)
        turn = np.argsort(order, axis=1)
        true = _true_neighbours(distinct, tried, k)
        for (query, _), own in zip(true, homes(_unit(np.array([v for _, v in true], float))) if true else []):
            places.append(turn[query, own].min())
            ratios.append(far[query, places[-1]] / max(far[query, 0], 1e-12))
    most, within = lists_to_read(np.array(places, np.int64), np.array(ratios), recall, probes, reach)

    def probed(x: np.ndarray) -> list[np.ndarray]:
        order, far = graph.value.ranked(x)
        keep = far <= within * far[:, :1] + 1e-12 if np.isfinite(within) else np.ones(far.shape, bool)
        keep[:, :8] = True
        return [row[ok][:most] for row, ok in zip(order, keep)]

    def assign(df: DataFrame, choose: Callable[[np.ndarray], list[np.ndarray]], rows: int) -> DataFrame:
        @F.arrow_udf("array<int>")
        def lists(embedding: pa.Array) -> pa.Array:
            out = []
            for start in range(0, len(embedding), rows):
                out += choose(_unit(_matrix(embedding.slice(start, rows))))
            return pa.array(out, pa.list_(pa.int32()))

        return df.withColumn("list", F.explode(lists("embedding")))

    postings = stored(assign(distinct, homes, 2048), "posting-lists")
    questions = stored(assign(asked, probed, 256), "probed-lists")
    parts = [
        -(-(df.groupBy("list").count().agg(F.max("count")).first()[0] or 1) // _PART) for df in (postings, questions)
    ]
    part = F.pmod(F.xxhash64("embedding"), F.lit(parts[0])).cast("int")
    other = F.pmod(F.xxhash64("embedding"), F.lit(parts[1])).cast("int")
    held = postings.select(
        "list", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(parts[1] - 1))).alias("other"), "embedding", "ids"
    )
    asking = questions.select(
        "list", F.explode(F.sequence(F.lit(0), F.lit(parts[0] - 1))).alias("part"), other.alias("other"), "embedding"
    )

    def compare(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"embedding": [], "vec_id": [], "score": []}
        if len(one) and len(two):
            points, ids = np.stack(one["embedding"]).astype(float), one["ids"].to_list()
            length = np.linalg.norm(points, axis=1)
            for start in range(0, len(two), 256):
                batch = two["embedding"].iloc[start : start + 256]
                query = np.stack(batch).astype(float)
                score = query @ points.T / (np.linalg.norm(query, axis=1)[:, None] * length)
                least = np.partition(score, max(0, len(ids) - k - 1), axis=1)[:, max(0, len(ids) - k - 1)]
                for vector, line, bound in zip(batch, score, least):
                    best = sorted((-line[j], i) for j in np.flatnonzero(line >= bound) for i in ids[j])[: k + 1]
                    found["embedding"] += [vector] * len(best)
                    found["vec_id"] += [i for _, i in best]
                    found["score"] += [-s for s, _ in best]
        kinds = {"embedding": object, "vec_id": "int64", "score": float}
        return pd.DataFrame({name: pd.Series(found[name], dtype=kind) for name, kind in kinds.items()})

    kind = distinct.schema["embedding"].dataType.simpleString()
    near = (
        held.groupBy("list", "part", "other").cogroup(asking.groupBy("list", "part", "other"))
        .applyInPandas(compare, f"embedding {kind}, vec_id bigint, score double")
        .groupBy("embedding", "vec_id").agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("embedding").orderBy(F.desc("score"), "vec_id")
    answers = (
        near.withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list(F.struct("turn", "vec_id", "score"))).alias("near"))
    )
    queries = rows.where("asks").select("embedding", F.col("vec_id").alias("query_id")).distinct()
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.join(answers, "embedding")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
    )


def _true_neighbours(vectors: DataFrame, queries: np.ndarray, k: int) -> list[tuple[int, list[float]]]:
    """The ``k`` vectors nearest to each of a few unit vectors but itself, from a pass over all."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, found = np.empty((len(shared.value), 0)), np.empty((len(shared.value), 0, shared.value.shape[1]))
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                points = _unit(_matrix(batch.column(0).slice(start, 8192)))
                score = shared.value @ points.T
                top = np.argsort(-score, axis=1)[:, : k + 1]
                scores = np.hstack([scores, np.take_along_axis(score, top, 1)])
                found = np.concatenate([found, points[top]], axis=1)
                top = np.argsort(-scores, axis=1)[:, : k + 1]
                scores, found = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top[:, :, None], 1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(scores)), scores.shape[1])), pa.array(scores.ravel()),
                pa.array(list(found.reshape(-1, found.shape[2])), pa.list_(pa.float64())),
            ],
            ["query", "score", "embedding"],
        )

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "embedding")
    rows = (
        vectors.select("embedding").mapInArrow(best, "query bigint, score double, embedding array<double>")
        .withColumn("turn", F.row_number().over(by_score)).where(F.col("turn").between(2, k + 1))
        .select("query", "embedding").collect()
    )
    return [(r["query"], r["embedding"]) for r in rows]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
