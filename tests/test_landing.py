"""Landing audit and typed CSV loads on small files made up for these tests."""

from __future__ import annotations

import os

import pytest

from paddock.schemas import RAW_SCHEMAS
from paddock.sources import landing
from paddock.sources.catalog import ensure_database, replace_table
from paddock.sources.landing import (
    PART_FILES,
    UnknownTables,
    landing_manifest_audit,
    load_raw_layer,
    load_raw_table,
    read_landing_csv,
    reload_selected_tables,
)

HEADER = "statusId,status\n"


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_audit_finds_missing_and_empty_files(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write(f"{root}/a.csv", "x\n1\n")
    _write(f"{root}/sub/b.csv", "")
    _write(f"{root}/sub/C.csv", "x\n")
    _write(f"{root}/extra.csv", "x\n")
    got = sorted(r[0] for r in landing_manifest_audit(spark, root, ["a.csv", "b.csv", "c.csv"])
                 .collect())
    assert got == ["b.csv", "c.csv"]
    assert [r[0] for r in landing_manifest_audit(spark, str(tmp_path / "none"), ["a.csv"])
            .collect()] == ["a.csv"]


def test_csv_quotes_markers_and_empty_fields(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write(f"{root}/statuses.csv",
           HEADER + '1,"a, b"\n2,"say ""hi"""\n3,"two\nlines"\n4,\\N\n5,\n6,""\n7,  padded  \n')
    rows = {r[0]: r[1] for r in read_landing_csv(spark, root, "statuses").collect()}
    assert rows == {1: "a, b", 2: 'say "hi"', 3: "two\nlines", 4: "\\N", 5: None, 6: None,
                    7: "  padded  "}


def test_failed_load_keeps_previous_table(spark, tmp_path):
    ensure_database(spark, "landing_tests", str(tmp_path / "db"))
    good = str(tmp_path / "good")
    _write(f"{good}/statuses.csv", HEADER + "1,Finished\n2,+1 Lap\n")
    load_raw_table(spark, good, "statuses", "landing_tests")
    for broken in (HEADER + "x,Finished\n", HEADER + "1\n"):
        bad = str(tmp_path / f"bad{len(broken)}")
        _write(f"{bad}/statuses.csv", broken)
        with pytest.raises(Exception):
            load_raw_table(spark, bad, "statuses", "landing_tests")
        assert spark.table("landing_tests.statuses").count() == 2
    load_raw_table(spark, good, "statuses", "landing_tests")
    assert spark.table("landing_tests.statuses").count() == 2


def test_part_file_layout(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write(f"{root}/statuses/part-1.csv", HEADER + "1,Finished\n")
    _write(f"{root}/statuses/part-2.csv", HEADER + "2,+1 Lap\n")
    assert read_landing_csv(spark, root, "statuses", layout=PART_FILES).count() == 2


def test_tables_in_parts_pass_the_audit_and_load_in_parallel(spark, tmp_path):
    root = str(tmp_path / "landing")
    for n in range(3):
        _write(f"{root}/statuses/part-{n}.csv", HEADER + f"{n},Finished\n")
    _write(f"{root}/circuits/part-0.csv", "")
    expected = ["statuses.csv", "circuits.csv"]
    missing = landing_manifest_audit(spark, root, expected, in_parts=["statuses", "circuits"])
    assert [r[0] for r in missing.collect()] == ["circuits.csv"]
    assert landing_manifest_audit(spark, root, expected).count() == 2
    ensure_database(spark, "parts_tests", str(tmp_path / "db"))
    load_raw_layer(spark, root, "parts_tests", ["statuses"], in_parts=["statuses"])
    assert sorted(r[0] for r in spark.table("parts_tests.statuses").collect()) == [0, 1, 2]
    assert len(spark.table("parts_tests.statuses").inputFiles()) > 1


def test_selected_tables_reload_from_part_files(spark, tmp_path):
    ensure_database(spark, "reload_parts_tests", str(tmp_path / "db"))
    for table, schema in RAW_SCHEMAS.items():
        replace_table(spark, spark.createDataFrame([], schema), "reload_parts_tests", table)
    root = str(tmp_path / "landing")
    for n in range(3):
        _write(f"{root}/statuses/part-{n}.csv", HEADER + f"{n},Finished\n")
    counts = reload_selected_tables(spark, root, "reload_parts_tests", ["statuses"], in_parts=["statuses"])
    assert [(r.table_name, r.row_count) for r in counts.where("reloaded").collect()] == [("statuses", 3)]


def test_a_file_in_two_folders_is_not_loaded_twice(spark, tmp_path):
    root = str(tmp_path / "landing")
    for folder in ("one", "two"):
        _write(f"{root}/{folder}/statuses.csv", HEADER + "1,Finished\n")
    with pytest.raises(ValueError, match="more than once"):
        load_raw_table(spark, root, "statuses", "landing_tests")


def test_unknown_table_names_are_rejected(spark, tmp_path):
    with pytest.raises(UnknownTables):
        reload_selected_tables(spark, str(tmp_path), "landing_tests", ["results", "nope"])


def test_many_tasks_load_a_large_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LARGE_FILE", 10_000)
    root = str(tmp_path / "landing")
    lines = [f'{i},"status {i},\nsecond line"\n' for i in range(1000)]
    _write(f"{root}/statuses.csv", HEADER + "".join(lines))
    ensure_database(spark, "large_file_tests", str(tmp_path / "db"))
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        assert read_landing_csv(spark, root, "statuses").rdd.getNumPartitions() > 1
        load_raw_layer(spark, root, "large_file_tests", ["statuses"])
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(map(tuple, spark.table("large_file_tests.statuses").collect())) == [
        (i, f"status {i},\nsecond line") for i in range(1000)
    ]
