"""Operators against brute-force versions on small rows made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import (
    check_accepted_values,
    check_relationships,
    check_unique,
    first_n_distinct,
    null_safe_join,
    ordered_numbering,
    running_totals,
    top_one,
)


def test_first_n_distinct_names(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, None), (1, "É"), (1, "Z"), (2, None)]
    df = spark.createDataFrame(rows, "g long, name string")
    got = {r["g"]: r["name"] for r in first_n_distinct(df, ["g"], "name", 3).collect()}
    assert got == {1: "Z, a, b"}


def test_top_one_orders_and_null_groups(spark):
    rows = [(None, 2, "x"), (None, 1, "y"), (1, 5, "a"), (1, 5, "b"), (1, 7, "c")]
    df = spark.createDataFrame(rows, "g long, v long, s string")
    got = top_one(df, ["g"], [-F.col("v"), F.col("s")], {"s": F.col("s")}).collect()
    assert sorted((r["g"] is None, r["s"]) for r in got) == [(False, "c"), (True, "x")]


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), (2, 2)], "k long, a long")
    right = spark.createDataFrame([(None, "n"), (2, "t")], "k long, b string")
    got = sorted((r["a"], r["b"]) for r in null_safe_join(left, right, ["k"]).collect())
    assert got == [(1, "n"), (2, "t")]


def test_running_totals_match_a_plain_window(spark):
    rnd = random.Random(7)
    rows = []
    for driver in range(4):
        # Driver 0 is hot: most of the rows.
        for i in range(400 if driver == 0 else 20):
            rows.append((driver, rnd.randint(1950, 1953), rnd.randint(1, 90), i,
                         rnd.choice([None, 0.5, 1.0, 10.0])))
    df = spark.createDataFrame(rows, "d long, season long, rnd long, id long, pts double")
    order = [F.col("season"), F.col("rnd"), F.col("id")]
    got = running_totals(
        df, ["d"], order, [F.col("season"), F.floor(F.col("rnd") / 8)],
        {"n": F.lit(1).cast("bigint"), "p": F.coalesce("pts", F.lit(0.0))},
    )
    w = Window.partitionBy("d").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.count(F.lit(1)).over(w).alias("n"),
                     F.sum(F.coalesce("pts", F.lit(0.0))).over(w).alias("p"))
    assert sorted(map(tuple, got.select("d", "id", "n", "p").collect()), key=lambda t: t[:2]) == \
        sorted(map(tuple, want.select("d", "id", "n", "p").collect()), key=lambda t: t[:2])


def test_ordered_numbering_is_a_global_row_number(spark):
    rows = [(r, i) for r in [None, 1, 2, 3] for i in range(5)]
    df = spark.createDataFrame(rows, "rnd long, i long")
    order = [F.col("rnd").asc_nulls_first(), F.col("i")]
    rnd = F.col("rnd")
    got = ordered_numbering(df, order, [rnd.isNotNull(), F.coalesce(rnd, F.lit(0))], "n")
    seq = [(r["rnd"], r["i"]) for r in got.orderBy("n").collect()]
    assert seq == sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    assert [r["n"] for r in got.orderBy("n").collect()] == list(range(1, 21))


def test_quality_checks(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    assert [r["k"] for r in check_unique(keys, "k").collect()] == [1]
    assert keys.where(F.col("k").isNull()).count() == 2
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    assert [r["k"] for r in check_relationships(child, "k", parent, "k").collect()] == [9, 9]
    vals = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "v string")
    got = [tuple(r) for r in check_accepted_values(vals, "v", ["a"]).collect()]
    assert got == [("x", 2)]


def test_exact_lower_median_matches_sorting(spark):
    from paddock.plans.laps import exact_lower_median

    rnd = random.Random(3)
    rows = [(0, rnd.choice([None, 1, 2, 2, 3, 5, 8])) for _ in range(501)]
    rows += [(g, rnd.randint(0, 9)) for g in (1, 2, 3) for _ in range(g * 2)]
    rows += [(4, None)]
    df = spark.createDataFrame(rows, "g long, v long")
    got = {r["g"]: r["median_v"] for r in exact_lower_median(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for h, v in rows if h == g and v is not None)
        if values:
            want[g] = values[-(-len(values) // 2) - 1]
    assert got == want
