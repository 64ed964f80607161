"""Whole operators on small made-up tables, against plain versions."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.llm import jobs, shingle_join
from paddock.llm.main_text import extract_main_text
from paddock.llm.mixing import mix_sources, mixed_documents
from paddock.llm.neighbours import nearest_vectors
from paddock.llm.packing import pack_documents
from paddock.llm.recurring import Frequencies
from paddock.llm.repeated_passages import whole_groups, without_repeats
from paddock.llm.shingle_join import near_duplicates
from paddock.llm.token_lengths import at_limits, length_histogram, length_quantiles
from paddock.llm.web_archive import archive_round_trip, base32_digest
from tests.llm.test_texts_and_models import plain_shingles

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, id int, spans string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, empty and null ones."""
    source = np.random.default_rng(8)
    words = ["".join(source.choice(list("abcdefghij"), source.integers(2, 9))) for _ in range(4000)]
    make = lambda n: " ".join(source.choice(words, n))
    passage = make(30)
    out = [None, "", "  ", "one", "one", "ONE", "two words"]
    for _ in range(12):
        text = make(source.integers(60, 200))
        out += [text, text]
        for edits in (1, 4, 9):
            own = text.split(" ")
            for at in source.integers(0, len(own), edits):
                own[at] = source.choice(words)
            out.append(" ".join(own))
    out += [make(40) + " " + passage + " " + make(40) for _ in range(6)] + ["la " * 200, "x " + "la " * 300]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None, f"s{k % 3}" if k % 7 else None, 0, k, k, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = [plain_shingles(t) for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(documents).collect()}
    assert got == {k: (len(s), component[k]) for k, s in enumerate(sets)}


def test_links_last_when_frequencies_are_rough(spark, monkeypatch):
    """Counters that many shingles share rank the columns of the same documents in any order."""
    count = shingle_join.feature_frequencies

    def rough(*args):
        counters = count(*args).counters
        return Frequencies(counters + np.random.default_rng(10).integers(0, 1000, len(counters)))

    monkeypatch.setattr(shingle_join, "feature_frequencies", rough)
    source = np.random.default_rng(11)
    words = lambda n: " ".join(map(str, source.integers(0, 1 << 40, n)))
    rows = []
    for k in range(0, 48, 4):
        common, other = words(104), words(80)
        texts = [f"{common} {words(10)}", f"{common} {words(10)}", f"{common} {other}", f"{other} {words(60)}"]
        rows += [(k + i, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(table).collect()}
    assert got == {k: k - (k % 4 == 1) for k in range(48)}


def test_every_text_of_a_repeated_id_links(spark):
    source = np.random.default_rng(12)
    words = lambda n: " ".join(map(str, source.integers(0, 1 << 40, n)))
    one, other = words(100), words(100)
    rows = [(5, f"{one} {words(5)}"), (5, f"{other} {words(5)}"), (7, f"{one} {words(5)}"), (9, f"{other} {words(5)}"), (4, words(50))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(table).collect())
    assert got == [(4, 4), (5, 5), (5, 5), (7, 5), (9, 5)]


def test_repeated_passages_equal_all_windows(documents, texts):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = True
        seen.update(windows)
        left = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone.tolist()))
        expected[k] = (len(data), int(gone.sum()), runs, left)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in without_repeats(documents).collect()}
    assert got == expected


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (1, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert Counter(tuple(r) for r in near_duplicates(table).collect()) == Counter(
        [(None, 2, None), (3, 2, 3), (3, 2, 3), (1, 0, 1)]
    )
    long = spark.createDataFrame([(None, "y" * 60), (2, "y" * 60), (2, "y" * 60)], "doc_id bigint, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in without_repeats(long).collect()) == [(0, 0), (2, 60), (2, 60)]


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("doc_id < 0")
    assert near_duplicates(none).count() == 0
    assert without_repeats(none).count() == 0
    assert length_histogram(none.withColumn("n_tokens", F.lit(1))).count() == 0
    assert pack_documents(none.withColumn("n_tokens", F.lit(1)), (8,)).count() == 0
    assert mix_sources(none, F.length("text"), (5, 2, 1)).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest_vectors(vectors, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert extract_main_text(pages).count() == 0


def test_mix_meets_its_targets(documents):
    rows = mix_sources(documents, F.length("text"), (5, 2, 1)).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert rows["taken"].sum() <= rows["size"].sum()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 2 * rows["size"].max()
    again = mix_sources(documents, F.length("text"), (5, 2, 1)).toPandas()
    assert dict(zip(rows["doc_id"], rows["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_documents_without_id_stay_in_the_mix(spark):
    rows = [(None, "one two three", "a"), (None, "four five six", "a"), (1, "seven eight nine", "a")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = mixed_documents(table, (1,))
    assert Counter(tuple(r) for r in mix.collect()) == Counter(rows)
    assert Counter(r["doc_id"] for r in jobs.pack_texts(mix).collect()) == Counter([None, None, 1])


def test_packing_places_every_token_once(spark):
    lengths = {k: n for k, n in enumerate([0, 1, 5, 16, 17, 40, 7, 7, 7])}
    table = spark.createDataFrame([*lengths.items(), (99, None)], "doc_id bigint, n_tokens bigint")
    rows = pack_documents(table, (8, 16)).collect()
    sequences, tokens = defaultdict(list), Counter()
    for r in rows:
        tokens[r["doc_id"]] += r["n_tokens"]
        sequences[r["sequence_id"], r["sequence_length"]].append((r["sequence_start"], r["n_tokens"]))
    assert tokens == Counter({k: n for k, n in lengths.items() if n})
    for (_, length), parts in sequences.items():
        end = 0
        for start, n in sorted(parts):
            assert start == end
            end += n
        assert end <= length


def test_histogram_answers_any_limit(spark):
    lengths = [0, 3, 3, 10, 2500, 1023, 1024]
    table = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens bigint"))
    for limit in (0, 3, 5, 1023, 9999):
        row = at_limits(table, [limit]).iloc[0]
        assert row["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["cut_documents"] == sum(n > limit for n in lengths)
    for row in table.collect():
        assert row["kept_tokens"] == sum(min(n, row["n_tokens"]) for n in lengths)
    assert length_quantiles(table, [0.5, 1.0]) == {0.5: 10, 1.0: 2500}


def test_archives_return_every_page(spark):
    # Pages invented for the test.
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, None, None), (3, "u", ""), (5, "v", "<p>é</p>"), (4, "w", "<p>é</p>"), (None, "n", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r for r in archive_round_trip(table).collect()}
    first = {1: None, 2: None, 3: 2, 5: 1, 4: 1, None: None}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), base32_digest(payload))
        assert (row["refers_to"], row["record_type"]) == (first[page_id], "revisit" if first[page_id] else "response")


def test_nearest_vectors_find_most_true_neighbours(spark):
    source = np.random.default_rng(9)
    points = source.normal(size=(1500, 8)).round(3)
    points[7:30] = points[7]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 8), (9003, [None] * 8), (9004, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 7, list_size=40, probes=16).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(7, 1500, 50):
        near = (-(unit @ unit[query]).round(12))
        near[query] = 9
        hits += len(set(np.lexsort((np.arange(1500), near))[:5]) & set(got[query]))
    assert len(got) == 30 and all(len(v) == 5 for v in got.values())
    assert got[7] == [8, 9, 10, 11, 12]
    assert hits >= 0.9 * 150


def test_more_lists_are_read_where_neighbours_need_them(spark):
    points = np.random.default_rng(14).normal(size=(3000, 32))
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 30 == 0, list_size=16, probes=8).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    true = {(q, int(v)) for q in range(0, 3000, 30) for v in np.argsort(-unit @ unit[q])[1:6]}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(true)


def test_copies_of_a_page_keep_their_text(spark):
    # Pages invented for the test.
    page = lambda *lines: "".join(f"<div>{x}</div>" for x in ("Home", *lines, "Imprint"))
    story = "The river rose in the night and by morning the old bridge was gone."
    other = "A baker from the next village has won the prize for the best bread."
    pages = [
        (1, "http://a.example/n/1", page(story)), (1, "http://a.example/n/1", page(story)),
        (2, "http://a.example/n/1/print", page("5 May", story)), (3, "http://a.example/n/2", page(other)),
        (4, "http://b.example/1", page(story)), (5, "http://b.example/2", page(story)),
    ]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in extract_main_text(table).collect())
    whole = f"Home {story} Imprint"
    assert got == [(1, story), (1, story), (2, f"5 May {story}"), (3, other), (4, whole), (5, whole)]


def test_edited_documents_follow_id_order(spark, tmp_path):
    texts = {5: "abcdefgh", 2: "0123456789", 9: None, 7: "x"}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in jobs.edited_fingerprints(spark, str(tmp_path)).collect()}
    edited = {2: "01234567ab", 5: "abcdefx", 7: "x", 9: ""}
    assert {k: r["edited_sha256"] for k, r in rows.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in edited.items()}


def test_quality_on_held_out_labels(spark, sf001):
    labels = jobs.read(spark, sf001, "labels")
    rows = jobs.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() >= 0.93


def test_batches_are_cut_between_groups():
    keys = [[1, 1, 2], [2], [2, 2], [3], [4, 4], [], [4, 5]]
    batches = [pa.record_batch({"key": pa.array(k, pa.int64())}) for k in keys]
    got = [b.column(0).to_pylist() for b in whole_groups(batches)]
    assert sum(got, []) == sum(keys, [])
    assert all(a[-1] != b[0] for a, b in zip(got, got[1:]))
