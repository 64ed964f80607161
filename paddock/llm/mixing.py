"""Mixing the documents of many sources towards target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.operators.relational import running_totals

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """How much of the mix each source should fill; one row per source.

    Sources in code-point order, null last, take the weights in turn and share the size of all
    documents. No target exceeds ``most_repeats`` times its source; the excess goes to the others
    by weight. The level at which all targets meet the total is found by ranking sources by the
    share at which they run out. Windows here see one row per source, never documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = sources.withColumn(
        "__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ).withColumn("__most", F.lit(float(most_repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    by_end = Window.orderBy(F.col("__most") / F.col("__weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("__most").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("__weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn(
        "__level", (F.sum("source_size").over(everything) - before) / weight_left
    )
    enough = F.when(
        F.col("__level") * F.col("__weight") <= F.col("__most") * (1 + 1e-12), F.col("__level")
    )
    shared = F.coalesce(F.max(enough).over(everything), F.lit(0.0))
    return level.select(
        "source", "source_size",
        F.least(F.col("__most"), shared * F.col("__weight")).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Sequence[float],
    most_repeats: int = 3,
    seed: int = 0,
    text_key: Column | None = None,
) -> DataFrame:
    """How often each document enters a mix as large as all documents together.

    Weighted fair queueing: documents of a source queue in an order shuffled by ``seed``, again
    and again up to ``most_repeats`` times. A document's virtual finish time is the size of its
    source queued up to and including it, divided by the source's target. All sources merge by
    finish time, and the mix ends where the next document would exceed its total size.

    ``documents`` needs ``doc_id`` and ``source``. Returns per row ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size), the same
    on every run. Null sizes count as 0; a null source is a source of its own; repeated rows queue
    one after the other. ``text_key`` is an optional further column that tells apart rows of one
    ``doc_id``; it is returned as ``text_key``.

    Sums run over bands of the shuffled order and of the finish time, so a source with a third of
    all documents is spread over many tasks.
    """
    key = text_key if text_key is not None else F.lit(0).cast("long")
    sizes = stored(
        documents.select(
            F.col("doc_id"), F.col("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            key.alias("text_key"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(sizes, weights, most_repeats), "source-targets").withColumn(
        "__source", F.xxhash64("source", F.col("source").isNull())
    )
    queued = running_totals(
        sizes.withColumn("__source", F.xxhash64("source", F.col("source").isNull())).withColumn(
            "__turn", F.xxhash64(F.lit(seed), "doc_id", "size", "text_key")
        ),
        ["__source"],
        [F.col("__turn"), F.col("doc_id"), F.col("size")],
        [F.shiftright("__turn", 54)],
        {"__queued": F.col("size")},
    )
    finish = [
        (F.lit(k) * F.col("source_size") + F.col("__queued")) / F.col("target")
        for k in range(most_repeats)
    ]
    timed = stored(
        queued.join(targets.drop("source"), "__source").select(
            "doc_id", "source", "size", "text_key", "source_size", "target",
            F.when(F.col("target") > 0, F.array(*finish)).otherwise(F.array().cast("array<double>"))
            .alias("finish"),
        ),
        "finish-times",
    )
    # Total size queued up to each moment: first by bands of time, then inside the bands.
    moments = timed.select("size", F.explode("finish").alias("at")).where("size > 0")
    merged = running_totals(
        moments.groupBy("at").agg(F.sum("size").alias("size")), [], [F.col("at")],
        [F.floor(F.col("at") / (1 + F.col("at")) * 8192)], {"mixed": F.col("size")},
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    end = merged.where(F.col("mixed") <= total).agg(F.max("at")).first()[0] or 0.0
    copies = F.size(F.filter("finish", lambda at: at <= end))
    return timed.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"), "text_key",
    )


def mixed_documents(
    documents: DataFrame, weights: Sequence[float], most_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its own columns.

    Documents without words take no room and stay out. Rows that are equal in id and text are
    looked up as one document; a null id equals a null id.
    """
    text_key = F.xxhash64("text")
    plan = (
        mix_sources(documents, word_count(F.col("text")), weights, most_repeats, seed, text_key)
        .where("taken > 0")
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
        .agg(F.max("copies").alias("__copies"))
    )
    matched = documents.join(
        plan, documents["doc_id"].eqNullSafe(plan["__id"]) & (F.xxhash64(documents["text"]) == plan["__key"])
    )
    return matched.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(
        *[documents[c] for c in documents.columns]
    )
