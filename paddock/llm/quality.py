"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import slices, text_bytes


def _byte_classes() -> np.ndarray:
    """Class of each byte: 1 lower case, 2 upper case, 3 digit, 4 space, 5 sentence mark,
    6 exclamation mark, 7 bar, 8 other sign, 9 part of a longer character."""
    table = np.full(256, 8, np.uint8)
    for k, chars in enumerate(
        (range(97, 123), range(65, 91), range(48, 58), (9, 11, 12, 13, 32), b".,;:?'\"()-", b"!", b"|"), 1
    ):
        table[list(chars)] = k
    table[128:] = 9
    return table


CLASSES = _byte_classes()
N_OWN = 15


def _repeated_words(line: bytes) -> float:
    words = line.split()
    return sum(map(eq, words, words[1:])) / max(len(words), 1)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the length of every line, and the first line of every text.

    A line's own features are its logarithmic length, shares of nine kinds of bytes, bytes per
    word, signs per word, whether the line occurred before in the text, the share of words equal to
    the word before, and a constant. The
    features of the lines before and after follow (zeros at the ends of a text). An empty or null
    text is one empty line.
    """
    data, ends = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(ends, breaks, side="right") - 1
    first = np.arange(len(texts)) + np.searchsorted(breaks, ends[:-1])
    n = len(texts) + len(breaks)
    start, stop = np.empty(n, np.int64), np.empty(n, np.int64)
    start[first] = ends[:-1]
    start[np.arange(len(breaks)) + owner + 1] = breaks + 1
    stop[np.arange(len(breaks)) + owner] = breaks
    stop[np.append(first[1:], n) - 1] = ends[1:]

    kind = CLASSES[data]
    length = stop - start
    x = np.zeros((n, N_OWN), np.float64)
    count = np.zeros(len(data) + 1, np.int32)
    full = np.maximum(length, 1)
    for k in range(1, 10):
        np.cumsum(kind == k, out=count[1:])
        x[:, k] = (count[stop] - count[start]) / full
    np.cumsum((kind[1:] == 4) & (kind[:-1] != 4), out=count[2:])
    words = 1 + count[stop] - count[start]
    x[:, 0] = np.log1p(length) / 5
    x[:, 10] = np.minimum(length / words / 10, 3)
    x[:, 11] = np.minimum((x[:, 6] + x[:, 7] + x[:, 8]) * full / words, 3)
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(first, n)))
    lines = [bytes(data[a:b]) for a, b in zip(start.tolist(), stop.tolist())]
    seen: set[tuple[int, bytes]] = set()
    for i, key in enumerate(zip(text_of.tolist(), lines)):
        x[i, 12] = key in seen
        seen.add(key)
    x[:, 13] = [_repeated_words(line) for line in lines]
    x[:, 14] = 1
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first], after[np.append(first[1:], n) - 1] = 0, 0
    return np.hstack([x, before, after]), length, first


@dataclass
class LineModel:
    """Weights for the state "good" of a line, and scores of moving between (bad, good)."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(
        self, x: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Per line the probability that it is good; per pair of neighbours that of each move.

        Forward and backward passes step through line numbers for all texts at once.
        """
        n = len(x)
        good = x @ self.weights
        emit = np.stack([np.zeros(n), good], 1)
        size = np.diff(np.append(first, n))
        order = np.argsort(-size, kind="stable")
        active = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), side="right")
        ahead, back = emit.copy(), np.zeros((n, 2))
        for t, k in enumerate(active[1:].tolist(), 1):
            at = first[order[:k]] + t
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + self.moves, axis=1)
        for t in range(len(active) - 1, 0, -1):
            at = first[order[: active[t]]] + t
            back[at - 1] = np.logaddexp.reduce(self.moves + (emit[at] + back[at])[:, None, :], axis=2)
        joint = ahead + back
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        inner = np.setdiff1d(np.arange(n), first, assume_unique=True)
        pair = np.exp(
            ahead[inner - 1][:, :, None] + self.moves + (emit + back)[inner][:, None, :]
            - total[inner][:, None, None]
        )
        return np.exp(joint[:, 1] - total), pair

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of each text, by length, that lies in good lines."""
        scores = []
        for part in slices(texts):
            x, length, first = line_features(part)
            good = self.marginals(x, first)[0]
            weight = length + 1.0
            scores.append(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)


def fit(texts: list[str | None], labels: list[int], steps: int = 250, penalty: float = 1e-3) -> LineModel:
    """A model under which the lines of good texts are good and those of bad texts bad.

    Maximises the penalised likelihood by Adam over all texts at once. Both labels weigh the same
    in total, and each text of a label the same however many lines it has. Without texts every line gets even odds.
    """
    model = LineModel(np.zeros(3 * N_OWN), np.zeros((2, 2)))
    if not texts:
        return model
    x, _, first = line_features(pa.array(texts, pa.string()))
    size = np.diff(np.append(first, len(x)))
    truth = np.repeat(np.asarray(labels, float), size)
    shares = np.bincount(labels, minlength=2) * max(len(set(labels)), 1)
    share = np.repeat(1 / size / shares[np.asarray(labels)], size)
    inner = np.setdiff1d(np.arange(len(x)), first, assume_unique=True)
    same = np.zeros((len(inner), 2, 2))
    same[np.arange(len(inner)), truth[inner].astype(int), truth[inner].astype(int)] = 1
    flat = np.zeros(3 * N_OWN + 4)
    mean, spread = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, steps + 1):
        good, pair = model.marginals(x, first)
        slope = np.concatenate([
            x.T @ ((truth - good) * share), np.einsum("nij,n->ij", same - pair, share[inner]).ravel()
        ]) - penalty * flat
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        flat = flat + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        model = LineModel(flat[:-4], flat[-4:].reshape(2, 2))
    return model


def fit_from_tables(documents: DataFrame, labels: DataFrame, label: str, most: int = 6000) -> LineModel:
    """Fit on at most ``most`` labelled documents, picked evenly by a hash of their id.

    Only these texts reach the driver. Rows with a null id or label don't count.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id", "__label")
        .limit(most)
    )
    rows = (
        documents.join(F.broadcast(picked), F.col("doc_id") == F.col("__id"))
        .select("__id", "__label", "text").orderBy("__id", "__label", "text").toPandas()
    )
    return fit(rows["text"].tolist(), rows["__label"].tolist())


def quality_score(model: LineModel, text: Column) -> Column:
    """The quality of a text between 0 and 1 as a column; null and empty texts get one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)
