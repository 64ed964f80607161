"""Stored marts after late result deliveries, against marts worked out anew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.operators import changed_rows
from paddock.plans import corrections
from paddock.plans.model import RacingModel
from paddock.plans.refresh import MART_NAMES, Namespaces, build_marts, publish_staging
from paddock.schemas import RAW_TABLES
from paddock.sources.catalog import ensure_database, replace_table
from paddock.sources.raw import catalog_reader, folder_reader


def _rows(df):
    return Counter(r[0] for r in df.select(F.to_json(F.struct("*"))).collect())


def test_changed_rows_count_repeats_and_take_nulls_as_equal(spark):
    schema = "a int, b string"
    before = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], schema)
    after = spark.createDataFrame([(1, None), (2, "x"), (None, "y"), (None, "y")], schema)
    assert {tuple(r) for r in changed_rows(before, after).collect()} == {(1, None, -1), (3, "y", -1), (None, "y", 2)}


def test_deliveries_bring_the_marts_up_to_date(spark, odd_dir, monkeypatch):
    read = folder_reader(spark, odd_dir)
    ns = Namespaces(raw="late_raw", marts="late_marts")
    ensure_database(spark, ns.raw)
    for table in RAW_TABLES:
        replace_table(spark, read(table), ns.raw, table)
    publish_staging(spark, ns.raw)
    build_marts(spark, ns.marts)
    before = {name: _rows(spark.table(f"{ns.marts}.{name}")) for name in MART_NAMES}
    deliveries = spark.read.parquet(f"{odd_dir}/result_deliveries.parquet")

    # The first run is cut off after two marts; the second one has to make up for it.
    written = []

    def stop_at_third(spark, df, database, name, **more):
        if len(written) == 2:
            raise InterruptedError
        written.append(name)
        return replace_table(spark, df, database, name, **more)

    with monkeypatch.context() as patch:
        patch.setattr(corrections, "replace_table", stop_at_third)
        with pytest.raises(InterruptedError):
            corrections.apply_result_deliveries(spark, deliveries, ns)
    report = {r[0]: tuple(r)[1:] for r in corrections.apply_result_deliveries(spark, deliveries, ns).collect()}

    model = RacingModel(catalog_reader(spark, ns.raw))
    latest = {r.resultId: r for r in deliveries.orderBy("deliveryId").collect()}
    assert spark.table(f"{ns.raw}.results").where(F.col("resultId").isin(list(latest))).count() == len(latest)
    for name in MART_NAMES:
        after = _rows(spark.table(f"{ns.marts}.{name}"))
        assert after == _rows(getattr(model, name)), name
        assert report[name][0] == after.total()
        if name not in written:
            assert report[name][1:] == ((before[name] - after).total(), (after - before[name]).total())
    assert report["fct_race_results"][1] > 0

    again = corrections.apply_result_deliveries(spark, deliveries, ns).collect()
    assert {tuple(r)[2:] for r in again} == {(0, 0)}
