"""One function per job over a folder of Parquet tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.fingerprints import entropy_counts, fingerprints, likeness
from paddock.llm.following import in_order
from paddock.llm.main_text import extract_main_text
from paddock.llm.mixing import mix_sources, word_count
from paddock.llm.neighbours import nearest_vectors
from paddock.llm.packing import pack_documents
from paddock.llm.phrases import collocations
from paddock.llm.quality import fit_from_tables, quality_score
from paddock.llm.repeated_passages import without_repeats
from paddock.llm.shingle_join import near_duplicates
from paddock.llm.source_divergence import source_divergence
from paddock.llm.token_lengths import default_ranks, length_histogram, with_token_counts
from paddock.llm.url_filter import Rule, judge_urls
from paddock.llm.web_archive import archive_round_trip

#: Sequence lengths that training permits, in tokens.
SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
#: Weights that sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: Which hosts, with the start of their paths, are allowed or blocked.
URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
#: Documents that score less are of low quality.
LEAST_QUALITY = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page without menus, notices and other repeated or marginal parts."""
    return extract_main_text(read(spark, folder, "pages"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """What every token length that occurs would cut and keep as a context limit."""
    documents = read(spark, folder, "documents")
    return length_histogram(with_token_counts(documents, [], default_ranks()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences, with an end token after every document."""
    return pack_texts(read(spark, folder, "documents"))


def pack_texts(documents: DataFrame) -> DataFrame:
    """``documents`` counted in tokens, one more each for the end token, and packed."""
    lengths = with_token_counts(documents, ["doc_id"], default_ranks())
    return pack_documents(lengths.withColumn("n_tokens", F.col("n_tokens") + 1), SEQUENCE_LENGTHS)


def in_held_out_fold(doc_id: str) -> F.Column:
    """Whether a document is in the fifth that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a model fitted on the labels outside the held-out fold."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~in_held_out_fold("doc_id"))
    score = quality_score(fit_from_tables(documents, labels, "quality"), F.col("text"))
    return documents.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int")
    )


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads after a round trip through compressed web archives."""
    return archive_round_trip(read(spark, folder, "pages")).drop("html")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How a fingerprint tells a document with its last quarter replaced from another document.

    The last quarter of each text gives way to the start of the next document by ``doc_id``; after
    the last comes the first. A null id comes before all others, equal ids go by text.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    counts = entropy_counts(documents)
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = in_order(documents, order, [F.col("text")], wrap=True)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = ()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, texts, blocks, ahead = (c.to_pylist() for c in part.columns)
                texts = [t or "" for t in texts]
                own = fingerprints(pa.array(texts), counts)
                rows = [*([last] if last else []), *zip(ids, texts, blocks, ahead, own)]
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3] and a[2] == b[2]]
                edited = [_edited(a[1], b[1]) for a, b in pairs]
                marks = fingerprints(pa.array(edited, pa.string()), counts)
                yield pa.RecordBatch.from_pylist([
                    {
                        "doc_id": a[0], "n_chars": len(a[1]), "edited_sha256": hashlib.sha256(text.encode()).hexdigest(),
                        "fingerprint": a[4], "edited_fingerprint": mark,
                        "near_edited": likeness(a[4], mark), "near_next": likeness(a[4], b[4]),
                    }
                    for (a, b), text, mark in zip(pairs, edited, marks)
                ], FINGERPRINT_ROWS)

    return rows.mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


FINGERPRINT_ROWS = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(read(spark, folder, "documents"), word_count(F.col("text")), SOURCE_WEIGHTS)
    return mix.drop("text_key")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 50 bytes that an earlier document has does to every document."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much each source's choice of words differs from its language's other sources."""
    return source_divergence(read(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or else by the words in it."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES, read(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(read(spark, folder, "documents"))
