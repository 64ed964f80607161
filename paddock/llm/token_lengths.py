"""Exact token counts of documents, and the length histogram that answers every context limit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.relational import running_totals

#: How byte-level vocabularies split text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: White space as Unicode defines it. No token of the pattern runs from other text into white space.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_REMEMBERED = 500_000
_BAND = 1024


def default_ranks() -> str:
    """The rank file of a public byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoder from the bytes of a rank file (lines of a base64 token and its rank)."""
    table = {base64.b64decode(t): int(r) for t, r in (x.split() for x in ranks.splitlines() if x)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


class ChunkCounts(dict):
    """Token count of each white-space-led chunk of text, encoded when first met."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encode = encoding.encode_ordinary

    def __missing__(self, chunk: str) -> int:
        n = len(self.encode(chunk))
        if len(chunk) < 64:
            self[chunk] = n
        return n

    def count(self, text: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, _CHUNK.findall(text)))


def with_token_counts(
    documents: DataFrame, keep: Sequence[str], ranks_path: str, text: str = "text"
) -> DataFrame:
    """The columns ``keep`` and ``n_tokens`` (long), the tokens of the whole text; 0 if null.

    ``ranks_path`` is read once by the caller's process and travels with the tasks (under 2 MB).
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    kept = documents.select(*keep, F.col(text).alias("__text"))
    schema = kept.drop("__text").withColumn("n_tokens", F.lit(0).cast("long")).schema

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts(load_encoding(ranks))
        for batch in batches:
            lengths = [counts.count(t.as_py() or "") for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(lengths, pa.int64())], [*keep, "n_tokens"]
            )

    return kept.mapInArrow(count, schema)


def length_histogram(lengths: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what that length would do as a context limit.

    Returns ``n_tokens``, ``documents`` (of exactly this length), ``documents_at_least`` and
    ``tokens_at_least`` (suffix sums: documents this long or longer, and their tokens),
    ``kept_tokens`` (all tokens left when documents are cut to this length), ``cut_documents``
    (longer ones) and ``fitting_share`` (share of documents that fit whole). Null lengths count
    as 0. No documents give no rows. Documents are first counted by length within each task;
    suffix sums run over bands of lengths, so no task sees all of them.
    """
    counted = (
        lengths.groupBy(F.coalesce(F.col(n_tokens), F.lit(0)).cast("long").alias("n_tokens"))
        .agg(F.count("*").alias("documents"))
    )
    sums = running_totals(
        counted,
        [],
        [F.col("n_tokens").desc()],
        [-F.floor(F.col("n_tokens") / _BAND)],
        {
            "documents_at_least": F.col("documents"),
            "tokens_at_least": F.col("documents") * F.col("n_tokens"),
        },
    )
    total = counted.agg(
        F.sum("documents").alias("__documents"),
        F.sum(F.col("documents") * F.col("n_tokens")).alias("__tokens"),
    )
    longer = F.col("documents_at_least") - F.col("documents")
    shorter = F.col("__tokens") - F.col("tokens_at_least")
    return sums.join(F.broadcast(total)).select(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        (shorter + F.col("documents_at_least") * F.col("n_tokens")).alias("kept_tokens"),
        longer.alias("cut_documents"),
        (1 - longer / F.col("__documents")).alias("fitting_share"),
    )


def at_limits(histogram: DataFrame, limits: Sequence[int]) -> pd.DataFrame:
    """For each context limit: documents cut, tokens kept and tokens lost.

    Any limit is answered from the shortest length above it, one row per limit: documents at or
    beyond that length are cut to the limit, the rest stay whole.
    """
    total = histogram.agg(F.max("tokens_at_least")).first()[0] or 0
    rows = []
    for limit in sorted(set(limits)):
        above = (
            histogram.where(F.col("n_tokens") > limit)
            .agg(F.max("documents_at_least"), F.max("tokens_at_least"))
            .first()
        )
        documents, tokens = above[0] or 0, above[1] or 0
        kept = total - tokens + documents * limit
        rows.append((limit, documents, kept, total - kept))
    return pd.DataFrame(rows, columns=["context_limit", "cut_documents", "kept_tokens", "lost_tokens"])


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> dict[float, int | None]:
    """The smallest length that at least each share of documents doesn't exceed."""
    row = histogram.agg(
        *[F.min(F.when(F.col("fitting_share") >= s, F.col("n_tokens"))) for s in shares]
    ).first()
    return dict(zip(shares, row))
