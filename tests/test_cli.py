"""The command line runs a named job and writes its result."""

from __future__ import annotations

from paddock.__main__ import main


def test_job_command_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "dim_drivers")
    assert main(["job", "dim_drivers", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0


def test_quality_job_writes_its_report_and_fails_when_a_check_does(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["job", "quality_report_all", "--tables", sf0001, "--out", out]) == 1
    assert spark.read.parquet(out).where("not passed").count() > 0


def test_ingest_laps_command_stores_distinct_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up lap rows for the test; the second file re-sends one row.
    header = "raceId,driverId,lap,position,time,milliseconds\n"
    (landing / "a.csv").write_text(header + "1,10,1,1,1:30.000,90000\n1,11,1,2,1:31.000,91000\n")
    (landing / "b.csv").write_text(header + "1,10,1,1,1:30.000,90000\n1,10,2,1,1:29.000,89000\n")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    args = ["ingest-laps", "--landing", str(landing), "--table", table, "--checkpoint", ckpt]
    assert main(args) == 0
    assert spark.read.parquet(table).count() == 3
