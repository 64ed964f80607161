"""Phrases whose words occur together more often than apart, found by dynamic itemset counting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored

#: What each byte becomes: A-Z in lower case, a tab a blank, ends of pieces a byte that UTF-8 never has.
_END = b"\xff"
_BYTES = bytes(
    255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_PLACE_TO_CUT = re.compile(rb"[ \xff]")
_PART_BYTES = 4 << 20
#: Phrases are told apart by this many marks when asking whether they are frequent.
_MARKS = 1 << 22
_NEVER = 255


def _parts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The words of texts in a row, about 4 MB at a time, with ``_END`` after every piece."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        text = text.translate(_BYTES) + _END
        start = 0
        while start < len(text):
            cut = _PLACE_TO_CUT.search(text, min(start + _PART_BYTES - size, len(text) - 1))
            held.append(text[start : cut.end()])
            size += cut.end() - start
            start = cut.end()
            if size >= _PART_BYTES:
                yield b"".join(held).replace(_END, b" \xff ").split()
                held, size = [], 0
    if held:
        yield b"".join(held).replace(_END, b" \xff ").split()


def _due_phrases(
    texts: Iterable[bytes], most_words: int, seed: str, active_from: np.ndarray, step: int, shards: int
) -> Iterator[tuple[pa.Array, ...]]:
    """Text, tag and count of the phrases that this step has to count, part by part.

    A tag has the phrase's mark, and the step it joined in as its last byte.

    A phrase is due for one cycle of ``shards`` steps from the step in which both the phrase
    without its last word and the phrase without its first word have become frequent.
    """
    before: list[bytes] = []
    for tokens in _parts(texts):
        tokens = before + tokens
        encoded = pa.array(tokens, pa.binary()).dictionary_encode()
        held_over, before = len(before), tokens[max(len(tokens) - most_words + 1, 0) :]
        del tokens
        ids, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        distinct = np.array(words.to_pylist(), object)
        hashes = pd.util.hash_array(distinct, hash_key=seed, categorize=False)[ids]
        inside = (distinct != _END)[ids]
        code, whole, mark = ids, inside, hashes
        since = np.zeros(len(ids), np.uint8)
        for length in range(1, most_words + 1):
            if length > 1:
                rest = len(ids) - length + 1
                if rest <= 0:
                    break
                frequent = active_from[(mark % _MARKS).astype(np.int64)]
                since = np.maximum(frequent[:-1], frequent[1:])
                if length > 2:
                    code = np.unique(code, return_inverse=True)[1]
                code = code[:-1] * len(words) + ids[length - 1 :]
                whole = whole[:-1] & inside[length - 1 :]
                mark = (mark[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (mark[:-1] >> np.uint64(29)) ^ hashes[length - 1 :]
            due = whole & (since <= step) & (since.astype(int) + shards > step) & (since != _NEVER)
            # Phrases that end among the words held over have been counted with the part before.
            due[: max(held_over - length + 1, 0)] = False
            at = np.flatnonzero(due)
            if not len(at):
                continue
            _, first, counts = np.unique(code[at], return_index=True, return_counts=True)
            first = at[first]
            columns = [words.take(pa.array(ids[first + k])) for k in range(length)]
            text = pc.binary_join_element_wise(*columns, b" ") if length > 1 else columns[0]
            tags = (mark[first] % _MARKS).astype(np.int32) << 8 | since[first]
            yield text.view(pa.string()), pa.array(tags, pa.int32()), pa.array(counts)


def phrase_counts(
    documents: DataFrame, by: str = "lang", text: str = "text", most_words: int = 3, least_count: int = 10,
    shards: int = 2,
) -> DataFrame:
    """Exact counts of all words, and of all phrases of 2 to ``most_words`` that occur ``least_count`` times.

    Returns ``by``, ``phrase`` (words joined by blanks), ``words`` (how many) and ``n``.

    Documents are dealt to ``shards`` (up to 50), which are scanned in turn, over and over. Words are
    counted from the start. A longer phrase joins in as soon as the phrases without its first and
    without its last word have both been seen ``least_count`` times, and leaves after one full cycle,
    when it has met every document; if it is rare, its count is dropped then. So later cycles look
    only for phrases that joined in late. More shards let phrases join earlier, but the counts so far
    are added up once per shard.

    Which phrases are frequent is known to the tasks as a table of marks of fixed size; phrases that
    share a mark with a frequent one are counted in vain, but rightly.
    """
    spark = documents.sparkSession
    rows = stored(
        documents.select(
            F.coalesce(F.col(by), F.lit("und")).alias("__by"), F.coalesce(F.col(text), F.lit("")).alias("__text"),
            (F.rand(17) * shards).cast("int").alias("__shard"),
        ),
        "text-shards",
        by="__shard",
    )
    schema = pa.schema([("by", pa.string()), ("phrase", pa.string()), ("tag", pa.int32()), ("n", pa.int64())])
    active_from = np.full(_MARKS, _NEVER, np.uint8)
    totals, step, last = None, 0, shards
    while step < last:
        known = spark.sparkContext.broadcast(active_from)

        def count(batches: Iterable[pa.RecordBatch], step: int = step, known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = batch.column(0)
                for group in groups.unique().to_pylist():
                    texts = (t.as_py() for t in batch.column(1).filter(pc.equal(groups, group)))
                    seed = blake2b(group.encode(), digest_size=8).hexdigest()
                    for found in _due_phrases(texts, most_words, seed, known.value, step, shards):
                        names = pa.array([group], pa.string()).take(pa.array(np.zeros(len(found[0]), np.int32)))
                        yield pa.RecordBatch.from_arrays([names, *found], schema=schema)

        shard = rows.where(F.col("__shard") == step % shards).select("__by", F.col("__text").cast("binary"))
        found = shard.mapInArrow(count, "by string, phrase string, tag int, n bigint")
        step += 1
        totals = stored(
            (found if totals is None else totals.unionByName(found))
            .groupBy("by", "phrase")
            .agg(F.max("tag").alias("tag"), F.sum("n").alias("n"))
            .where((F.col("n") >= least_count) | (F.col("tag") % 256 + shards > step) | ~F.contains("phrase", F.lit(" "))),
            "phrase-totals",
        )
        known.unpersist()
        frequent = totals.where((F.col("n") >= least_count) & (_words("phrase") < most_words))
        marks = frequent.select(F.shiftright("tag", 8).alias("mark")).distinct().toArrow()["mark"].to_numpy()
        marks = marks[active_from[marks] == _NEVER]
        active_from[marks] = step
        if len(marks):
            last = step + shards
    return totals.select(F.col("by").alias(by), "phrase", _words("phrase").alias("words"), "n")


def _words(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def collocations(
    documents: DataFrame, by: str = "lang", text: str = "text", most_words: int = 3, least_count: int = 10,
    covered_percent: int = 50, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each group of ``by`` whose words belong together.

    A phrase of 2 to ``most_words`` words that occurs ``a`` times, at least ``least_count``, is cut
    in two where that scores least: ``score`` is a million times ``a * a / (l * r)``, rounded down,
    for parts that occur ``l`` and ``r`` times. It is exact for counts up to 10**15. A phrase goes
    if a longer one that contains it occurs at least ``covered_percent`` of a hundred times as
    often. Rows are ranked by score, then by ``a``, then by phrase; ``n`` counts all words of the group.

    Text is cut into pieces at ``. , ; : ! ?`` and line ends, and into words at blanks and tabs; only
    A-Z are lower-cased, and phrases don't cross pieces. A null group is called ``und``. Null and
    empty texts have no words, repeated documents count each time, other columns play no part, and
    an empty table gives no rows.
    """
    counts = phrase_counts(documents, by, text, most_words, least_count)
    known = counts.where(F.col("n") >= least_count)
    phrases = known.where("words > 1").withColumnRenamed("n", "a")
    part = lambda name, n: known.select(by, F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (
        phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
        .withColumns({
            "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)"),
        })
        .join(part("first", "l"), [by, "first"])
        .join(part("rest", "r"), [by, "rest"])
        .withColumn("score", F.expr(
            "(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
            " div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"
        ))
    )
    scored = cuts.groupBy(by, "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = (
        phrases.where("words > 2")
        .withColumn("all", F.split("phrase", " "))
        .select(by, "a", F.explode(F.expr(
            "flatten(transform(sequence(2, words - 1), n ->"
            " transform(sequence(1, words - n + 1), i -> array_join(slice(all, i, n), ' '))))"
        )).alias("phrase"))
        .groupBy(by, "phrase")
        .agg(F.max("a").alias("longer"))
    )
    order = Window.partitionBy(by).orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = (
        scored.join(longer, [by, "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )
    sizes = counts.where("words = 1").groupBy(by).agg(F.sum("n").alias("n"))
    return best.join(sizes, by).select(
        by, F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
