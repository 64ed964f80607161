"""URL verdicts, phrases and source divergence on small made-up tables, against plain versions."""

import itertools
import re
from collections import Counter
from math import log

import numpy as np
import pytest

from paddock.llm import jobs, phrases
from paddock.llm.phrases import collocations
from paddock.llm.source_divergence import source_divergence
from paddock.llm.terms import document_terms
from paddock.llm.url_filter import Rule, best_split, judge_urls

COLUMNS = "doc_id bigint, text string, lang string, source string, n bigint, words int, phrase string, term string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with few words, so that phrases recur; some empty, null or repeated."""
    source = np.random.default_rng(3)
    words = ["Ab", "ab", "été", "c", "D'e", "\x1cf", "日本", "gh1ij", "b"]
    gaps = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", " ! "]
    out = [(0, None, None, None), (1, "", "en", ""), (2, " .\t", None, "s1"), (3, None, "xx", "s9")]
    for k in range(4, 160):
        text = "".join(w + g for w, g in zip(source.choice(words, 30), source.choice(gaps, 30)))
        out.append((k, text, [None, "en", "fr", "und"][k % 4], [None, "s1", "s2", "", "s3"][k % 5]))
    return out + out[-5:]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 0, 1, "p", "t") for r in rows], COLUMNS).repartition(5)


def plain_collocations(rows, most_words, least, percent, top):
    counts = {}
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            for n in range(1, most_words + 1):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in common.items():
            for i, j in itertools.combinations(range(len(p) + 1), 2):
                if j - i < len(p):
                    covered[p[i:j]] = max(covered[p[i:j]], a)
        ranked = []
        for p, a in common.items():
            if not covered[p] or 100 * covered[p] < percent * a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n, -score))
    return out


@pytest.mark.parametrize("most_words, least, top", [(2, 3, 2000), (3, 10, 2000), (4, 4, 50)])
def test_phrases_equal_plain_counts(documents, rows, most_words, least, top):
    got = collocations(documents, most_words=most_words, least_count=least, top=top).collect()
    expected = plain_collocations(rows, most_words, least, 50, top)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_phrase_counts_do_not_depend_on_the_shards(documents):
    found = [
        set(map(tuple, phrases.phrase_counts(documents, least_count=6, shards=n).collect()))
        for n in (1, 5)
    ]
    assert found[0] == found[1] and any(r[2] == 3 for r in found[0])


def test_phrases_across_the_parts_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_PART_BYTES", 7)
    text = "a b c, dd a b c dd a b.c dd " * 9 + "e" * 50 + " a b"
    none_frequent = np.zeros(phrases._MARKS, np.uint8)
    found = Counter()
    for phrase, _, n in phrases._due_phrases([text.encode(), b"b c"], 3, "0" * 16, none_frequent, 0, 1):
        found.update(dict(zip(phrase.to_pylist(), n.tolist())))
    expected = Counter()
    for piece in [*re.split("[.,]", text), "b c"]:
        words = piece.split()
        expected.update(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert found == expected


def test_source_divergence_equals_plain_arithmetic(documents, rows):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    groups, holders = {}, {}
    for _, text, lang, source in rows:
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms(text))
        holders.setdefault(lang or "", Counter()).update(set(terms(text)))
    expected = set()
    for lang, sources in groups.items():
        kept = {t for t, n in holders[lang].items() if n >= 10}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            telling = [(-far(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(telling)[:10]):
                expected |= {(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(found, 1)}
    got = source_divergence(documents).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_terms_of_a_text_with_one_very_long_word():
    assert document_terms(("x1Ü" + "y" * 3_000_000 + " x").encode()) == {b"x": 2, ("Ü" + "y" * 3_000_000).encode(): 1}


def test_best_split_is_the_likeliest_of_all():
    known, total = {"a": 9, "b": 2, "ab": 40, "ba": 5, "abba": 1, "c": 3, "cab": 6}, 100

    def likelihood(words):
        return sum(log(known[w] / total) if w in known else log(10) * (1 - len(w)) - log(total + 1) for w in words)

    for name in ("abba", "cabab", "xyab", "abxcab", "zz", "bacabba"):
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(name)), n) for n in range(len(name)))
        splits = [[name[a:b] for a, b in zip((0, *c), (*c, len(name)))] for c in cuts]
        found = best_split(name, known, total)
        assert "".join(found) == name
        assert likelihood(found) == pytest.approx(max(map(likelihood, splits)))
    assert best_split("", known, total) == []
    assert best_split("ab", {}, 1000) == ["ab"]


RULES = [Rule("com", "/", "allow"), Rule("shop.com", "/x/", "block"), Rule("net", "/", "block")]


def test_urls_by_rules_and_by_words(spark):
    """Made-up URLs: blocked ones sell pills, allowed ones write about cats."""
    urls = {
        "http://CheapPills.net/Buy?a=/x/": ("cheappills.net", "/Buy", "net/", "block"),
        "https://pillstore.net/buy/pills#top": ("pillstore.net", "/buy/pills", "net/", "block"),
        "http://catnews.com/en/Cats": ("catnews.com", "/en/Cats", "com/", "allow"),
        "http://a.shop.com/x/1": ("a.shop.com", "/x/1", "shop.com/x/", "block"),
        "http://workshop.com/x/": ("workshop.com", "/x/", "com/", "allow"),
        "http://news.com/cats/en": ("news.com", "/cats/en", "com/", "allow"),
        "http://com": ("com", "", None, "allow"),
        "http://pillscheap.org/buy": ("pillscheap.org", "/buy", None, "block"),
        "http://newscats.org/en/": ("newscats.org", "/en/", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(
        [(k, u, "x", "y", 1) for k, u in [*enumerate(urls), *enumerate(urls)]],
        "page_id int, url string, host string, name string, n int",
    )
    texts = spark.createDataFrame([("cheap pills store work shop cat cats news, Cheap pills news cats",), (None,)], "text string")
    got = judge_urls(pages, RULES, texts).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        expected = list(urls.values())[row.page_id]
        assert tuple(row)[1:4] == expected[:3]
        assert row.verdict == expected[3] if expected[3] else row.verdict in ("allow", "block")


def test_empty_tables_give_no_rows(spark, documents):
    pages = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(pages, RULES, documents).collect() == []
    one = spark.createDataFrame([(1, "http://x.org/")], "page_id int, url string")
    assert judge_urls(one, [], documents.limit(0)).collect() == [(1, "x.org", "/", None, "allow")]
    assert collocations(documents.limit(0)).collect() == []
    assert source_divergence(documents.limit(0)).collect() == []


@pytest.mark.parametrize("job", ["page_url_verdicts", "phrase_collocations", "source_divergence_audit"])
def test_jobs_on_odd_tables(spark, odd_dir, job):
    assert getattr(jobs, job)(spark, odd_dir).count()
