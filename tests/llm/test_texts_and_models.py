"""Helpers that work on a batch of texts, against plain versions on small made-up texts."""

import base64
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import fingerprints, main_text, packing, quality, repeated_passages, shingle_join, token_lengths
from paddock.llm.suffix_groups import suffix_array

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "A b C d E", "a b c d e f a b c d e f", "é ñ\xa0x  y\n z ü w", "x" * 5000]


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingles_are_equal_where_word_sequences_are():
    hashes, sizes = shingle_join.word_shingles(pa.array(ODD_TEXTS))
    own = np.split(hashes, np.cumsum(sizes)[:-1])
    plain = [plain_shingles(t) for t in ODD_TEXTS]
    assert sizes.tolist() == [len(p) for p in plain]
    for i, a in enumerate(own):
        for j, b in enumerate(own):
            assert len(np.intersect1d(a, b)) == len(plain[i] & plain[j])


def test_suffix_array_sorts_all_suffixes():
    source = random.Random(1)
    for _ in range(500):
        text = [source.randrange(source.choice([1, 2, 3, 5])) for _ in range(source.randrange(40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_windows_get_their_first_owner():
    source = random.Random(2)
    pieces = ["".join(source.choice("ab") for _ in range(source.randrange(6, 14))).encode() for _ in range(40)]
    owners = [source.randrange(9) for _ in pieces]
    for piece, runs in zip(pieces, repeated_passages.first_owners(pieces, owners, 6)):
        got = [owner for a, b, owner in runs for _ in range(a, b + 1)]
        assert got == [
            min(o for p, o in zip(pieces, owners) if piece[i : i + 6] in p) for i in range(len(piece) - 5)
        ]


def test_token_counts_by_chunk_equal_those_of_whole_texts():
    with open(token_lengths.default_ranks(), "rb") as file:
        encoding = token_lengths.load_encoding(file.read())
    counts = token_lengths.ChunkCounts(encoding)
    source = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + [
        "".join(source.choice(["a", "don't", " ", "  ", "\n", "9", "!", "é", "\xa0", "　", "\x1c"]) for _ in range(60))
        for _ in range(200)
    ]
    for text in texts:
        assert counts.count(text) == len(encoding.encode_ordinary(text))


def test_sequences_hold_every_piece_and_shrink_to_their_contents():
    source = np.random.default_rng(4)
    lengths = source.integers(1, 65, 500)
    packed = packing.fill_sequences(lengths, (16, 32, 64))
    assert sorted(lengths) == sorted(n for _, taken in packed for n, times in taken for _ in range(times))
    for capacity, taken in packed:
        used = sum(n * times for n, times in taken)
        assert capacity == min(c for c in (16, 32, 64) if c >= used)
    assert sum(c for c, _ in packed) < 1.05 * lengths.sum()
    assert packing.fill_sequences(np.array([], int), (16,)) == []


def test_a_cheaper_length_is_preferred():
    packed = packing.fill_sequences(np.full(64, 8), (16, 64), costs=(1, 100))
    assert {c for c, _ in packed} == {16}


def test_line_model_tells_junk_lines():
    # Texts invented for the test.
    good = [f"The {w} walks home in the evening.\nIt rains on the {w} again." for w in "cat dog man boy girl hen".split()]
    bad = [f"{w}!!! $$$ {w}!!! $$$\n### {w} ### {w} ###" for w in "CAT DOG MAN BOY GIRL HEN".split()]
    model = quality.fit(good[:4] + bad[:4], [1] * 4 + [0] * 4)
    scores = model.score(pa.array(good[4:] + bad[4:] + [None, ""]))
    assert scores[:2].min() > 0.8 and scores[2:4].max() < 0.2
    assert scores[4] == scores[5] and 0 <= scores[4] <= 1


def test_marginals_equal_those_over_all_label_sequences():
    source = np.random.default_rng(5)
    model = quality.LineModel(source.normal(size=3), source.normal(size=(2, 2)))
    x, first = source.normal(size=(7, 3)), np.array([0, 1, 5])
    good, _ = model.marginals(x, first)
    for a, b in zip(first, [*first[1:], 7]):
        weight, hits = 0.0, np.zeros(b - a)
        for code in range(2 ** (b - a)):
            y = [(code >> k) & 1 for k in range(b - a)]
            w = np.exp(sum(x[a + k] @ model.weights for k in range(b - a) if y[k]) + sum(model.moves[i, j] for i, j in zip(y, y[1:])))
            weight, hits = weight + w, hits + w * np.array(y)
        assert good[a:b] == pytest.approx(hits / weight)


def test_fingerprints_follow_shared_text():
    source = random.Random(6)
    word = lambda: "".join(source.choice("abcdefghijklmnop") for _ in range(source.randrange(2, 9)))
    one, other = (" ".join(word() for _ in range(900)) for _ in range(2))
    edited = one[: len(one) * 3 // 4] + other[: len(one) // 4]
    texts = pa.array([one, other, edited, one, None, ""])
    counts = np.bincount(fingerprints._windows(texts)[0], minlength=fingerprints.LEVELS)
    marks = fingerprints.fingerprints(texts, counts)
    assert marks[0] == marks[3] and marks[4] == marks[5]
    assert fingerprints.likeness(marks[0], marks[2]) > 0.6 > 0.1 > fingerprints.likeness(marks[0], marks[1])
    assert len(base64.b64decode(marks[0].split(":")[1])) > fingerprints.FILTER_BITS // 8


def test_fingerprints_read_all_of_a_text_without_spaces():
    source = random.Random(13)
    text = lambda n: "".join(chr(source.randrange(0x3041, 0x3097)) for _ in range(n))
    start, one, other = text(5), text(945), text(945)
    texts = pa.array([start + one, start + other, start + one[:700] + other[:245], "x" * 5000, "word " + "y" * 17])
    level, _, owner = fingerprints._windows(texts)
    marks = fingerprints.fingerprints(texts, np.bincount(level, minlength=fingerprints.LEVELS))
    assert fingerprints.likeness(marks[0], marks[1]) < 0.1
    assert 0.5 < fingerprints.likeness(marks[0], marks[2]) < 1
    assert (owner == 3).sum() < 2 * 5000 / fingerprints.WINDOW and (owner == 4).sum() == 3
    alone = [fingerprints.fingerprints(texts.slice(k, 1), np.bincount(level, minlength=fingerprints.LEVELS))[0] for k in range(5)]
    assert alone == marks


def test_page_lines_and_shared_lines():
    # A page invented for the test.
    page = (
        "<html><head><title>t</title><body class=x><div class='site-menu'>Home</div><header>Site</header>"
        "<article><header><h1>Big &amp; news</h1></header><p>One<b>two</b>&nbsp; three<p>four<br>five"
        "<script>if (a<b) {}</script><aside>ad</aside></article><section id=comments><p>me too</p></section>"
        "<footer>(c)</footer></body></html>"
    )
    lines = main_text.page_lines(page)
    assert main_text.main_text(lines, None) == "Big & news Onetwo three four five"
    assert main_text.main_text(lines, lines) == "Big & news Onetwo three four five"
    plain = main_text.page_lines("<div>menu</div><div>own text</div><div>end</div>")
    other = main_text.page_lines("<div>menu</div><div>else</div><div>more</div><div>end</div>")
    assert main_text.main_text(plain, other) == "own text"
    assert main_text.page_lines("") == [] and main_text.page_lines("a < b <p") == [("a < b <p", 0)]


def test_shared_lines_are_a_longest_common_subsequence():
    source = random.Random(7)
    for _ in range(300):
        a, b = ([source.choice("abcd") for _ in range(source.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[k] for k in sorted(main_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)
