"""Allowing and blocking URLs: by rules, and by the words in host and path where no rule fits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf, log
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.terms import term_counts

#: Runs of letters: ASCII letters in lower case and everything beyond ASCII.
_NAMES = r"[^\x00-\x60\x7B-\x7F]+"
#: Log-likelihoods are whole millionths, so that sums don't depend on their order.
_UNIT = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, as far as the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^[\s\S]*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def best_split(name: str, known: dict[str, int], total: int) -> list[str]:
    """The likeliest way to read ``name`` as words in a row (Viterbi over a unigram model).

    ``known`` has the counts of words among ``total``. A stretch that isn't a known word can be
    one too; its likelihood falls tenfold with every letter. Of equal splits, the one whose last
    words are longest wins.
    """
    longest = max(map(len, known), default=0)
    # The best split of each prefix, and the best that ends in an unknown stretch: likelihood and where its last word starts.
    best = [(0.0, 0)]
    unknown = (-inf, 0)
    for end in range(1, len(name) + 1):
        begun = best[-1][0] + log(10) - log(total + 1)
        unknown = max((unknown[0] - log(10), unknown[1]), (begun - log(10), end - 1), key=lambda o: (o[0], -o[1]))
        options = [
            (best[start][0] + log(known[name[start:end]] / total), start)
            for start in range(max(0, end - longest), end) if name[start:end] in known
        ]
        best.append(max(unknown, *options, key=lambda o: (o[0], -o[1])) if options else unknown)
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented_names(names: DataFrame, word_counts: DataFrame, longest_word: int = 24) -> DataFrame:
    """``names`` (distinct, column ``name``) with ``words``, the words that each is made of.

    ``word_counts`` has ``term`` and ``n``. Words of up to ``longest_word`` letters are looked up:
    every stretch of a name meets its count in a join, so the dictionary may be of any size.
    """
    word_counts = stored(word_counts.select("term", "n"), "word-counts")
    total = word_counts.agg(F.sum("n")).first()[0] or 1
    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    stretches = (
        names.where(F.length("name") > 0)
        .select("name", starts)
        .select("name", F.explode(F.expr(
            f"transform(sequence(1, least({longest_word}, length(name) - start + 1)), n -> substring(name, start, n))"
        )).alias("term"))
        .distinct()
    )
    known = (
        stretches.join(word_counts.where(F.length("term") <= longest_word), "term")
        .groupBy("name")
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("known"))
    )

    @F.arrow_udf("array<string>")
    def split(name: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array(
            [best_split(a, dict(b or ()), total) for a, b in zip(name.to_pylist(), known.to_pylist())],
            pa.list_(pa.string()),
        )

    return names.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def _name_weights(names: DataFrame) -> DataFrame:
    """How much each name speaks for blocking: the log-likelihood ratios of its words added up.

    ``names`` has ``name``, ``words`` and how often blocked and allowed URLs have the name.
    """
    words = names.select("name", "blocked", "allowed", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    counts = stored(counts, "url-words")
    blocked, allowed, size = counts.agg(F.sum("blocked"), F.sum("allowed"), F.count("*")).first()
    ratio = F.log((F.col("blocked") + 1) / F.lit((blocked or 0) + size + 1)) - F.log(
        (F.col("allowed") + 1) / F.lit((allowed or 0) + size + 1)
    )
    weights = counts.select("word", F.round(ratio * _UNIT).cast("long").alias("weight"))
    return words.select("name", "word").join(weights, "word").groupBy("name").agg(F.sum("weight").alias("weight"))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], texts: DataFrame, keep: Iterable[str] = ("page_id",), url: str = "url"
) -> DataFrame:
    """Host, path, the rule that decides, and the verdict (``allow`` or ``block``) for every URL.

    Of the ``rules`` that fit, the one with the longest host and path decides. They form one
    expression, so give up to some hundred. URLs that no rule fits are judged by a multinomial
    naive Bayes classifier: it learns from the URLs that rules decide how much each word speaks
    for blocking, and blocks what is likelier to be blocked than allowed. Words are the runs of
    letters in the path, and those in the host after splitting names like ``cheapflights`` into
    the likeliest words, as counted over all of ``texts`` (column ``text``).

    Returns the columns ``keep``, then ``host``, ``path``, ``rule`` and ``verdict``, one row per row
    of ``pages``. A null URL, or one without ``://``, has an empty host and path; no rule fits it, and
    the share of blocked URLs alone decides. If rules decide nothing, all is allowed. Repeated
    rows are judged alike, an empty table gives no rows, and other columns play no part.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(*keep, host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.name))

    def chosen(value: str) -> Column:
        cases = ((r.fits(F.col("host"), F.col("path")), F.lit(getattr(r, value))) for r in ranked)
        return reduce(lambda so_far, case: so_far.when(*case), cases, F.when(F.lit(False), F.lit("")))

    judged = parts.withColumns({"rule": chosen("name"), "verdict": chosen("verdict")})
    # Equal URLs are judged once. Names of the host are marked, for only they are split.
    urls = stored(
        judged.groupBy("host", "path").agg(F.max("verdict").alias("verdict"), F.count("*").alias("n")), "urls"
    )
    names = F.expr(
        "concat(transform(regexp_extract_all(host, pattern, 0), x -> concat('.', x)),"
        " regexp_extract_all(lower_path, pattern, 0))"
    )
    named = urls.withColumns({"pattern": F.lit(_NAMES), "lower_path": _lower(F.col("path"))}).withColumn("names", names)
    count = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0))
    n_block, n_allow = (x or 0 for x in urls.agg(count("block"), count("allow")).first())

    found = stored(
        named.select("verdict", "n", F.explode("names").alias("name"))
        .groupBy("name").agg(count("block").alias("blocked"), count("allow").alias("allowed")),
        "url-names",
    )
    in_host = F.col("name").startswith(".")
    split = segmented_names(
        found.where(in_host).select(F.expr("substring(name, 2)").alias("name")), term_counts(texts)
    )
    words = split.select(F.concat(F.lit("."), "name").alias("name"), "words").unionByName(
        found.where(~in_host).select("name", F.array("name").alias("words"))
    )
    weights = _name_weights(found.join(words, "name"))

    prior = round(_UNIT * (log(n_block + 1) - log(n_allow + 1)))
    scores = (
        named.where("verdict is null")
        .select("host", "path", F.explode_outer("names").alias("name"))
        .join(weights, "name", "left")
        .groupBy("host", "path")
        .agg((F.coalesce(F.sum("weight"), F.lit(0)) + prior).alias("score"))
    )
    by_words = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.join(scores, ["host", "path"], "left").select(
        *keep, "host", "path", "rule", F.coalesce("verdict", by_words).alias("verdict")
    )
