"""Landing files read in blocks: quoted line breaks at every place, and records that can't be loaded."""

import csv
import random
from collections import Counter

import pytest

from paddock.sources import landing
from paddock.sources.landing import landing_rejects, read_landing_csv

HEADER = ["driverId", "driverRef", "number", "code", "forename", "surname", "dob", "nationality", "url"]


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that records reach over their ends."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in old:
        spark.conf.set(key, "300")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def test_blocks_give_the_rows_of_one_task(spark, tmp_path, small_blocks):
    """Made-up drivers whose names hold commas, quotes and many line breaks."""
    source = random.Random(5)
    parts = ["a", "b ", ",", '"', "\n", "\n\n", "é", '",\n"', ""]
    rows = [
        [k, "ref", "\\N", None, "".join(source.choices(parts, k=source.choice([1, 3, 9]))), "x", " y ", "", "u"]
        for k in range(300)
    ]
    rows[40][4] = "\n, \"" * 400  # longer than several blocks
    with open(tmp_path / "drivers.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([HEADER, *rows])
    found = read_landing_csv(spark, str(tmp_path), "drivers", in_blocks=True)
    assert found.rdd.getNumPartitions() > 10
    expected = Counter(tuple(v if v != "" else None for v in row) for row in rows)
    assert Counter(map(tuple, found.collect())) == expected
    assert Counter(map(tuple, read_landing_csv(spark, str(tmp_path), "drivers").collect())) == expected


@pytest.mark.parametrize("large_file", [landing.LARGE_FILE, 1])
def test_rejects_are_what_stops_the_load(spark, tmp_path, monkeypatch, large_file):
    """Made-up damage in two files; the third is sound."""
    monkeypatch.setattr(landing, "LARGE_FILE", large_file)
    (tmp_path / "statuses.csv").write_text('statusId,status\r\n1,ok\r\n"2","a ""b"", c"\r\nx,bad\r\n3\r\n3\r\n')
    (tmp_path / "pit_stops.csv").write_text(
        "raceId,driverId,stop,lap,time,duration,milliseconds\n1,2,,12.5,t,d,7\n9,\\N,1,1,t,d, 5\n8,1,1,1,t,d,5,6\n"
    )
    (tmp_path / "constructors.csv").write_text('constructorId,constructorRef,name,nationality,url\n1,a,"b\nc",,\n')
    found = landing_rejects(spark, str(tmp_path), ["statuses", "pit_stops", "constructors"]).collect()
    assert Counter(map(tuple, found)) == Counter({
        ("statuses.csv", "statusId", "x", "x"): 1,
        ("statuses.csv", "status", "3", None): 2,
        ("pit_stops.csv", "lap", "1", "12.5"): 1,
        ("pit_stops.csv", "driverId", "9", "\\N"): 1,
        ("pit_stops.csv", "milliseconds", "9", " 5"): 1,
        ("pit_stops.csv", None, "8", None): 1,
    })
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILFAST"):
        read_landing_csv(spark, str(tmp_path), "pit_stops", in_blocks=True).collect()


def test_rejects_of_ordinary_files_need_no_python(spark, tmp_path):
    """Made-up laps: Spark's reader finds the two bad records, one with a line break, and only these are looked at."""
    laps = "".join(f'{k},1,1,1,"1:\n{k}",{"x" if k in (7, 1900) else 5}\n' for k in range(2000))
    (tmp_path / "lap_times.csv").write_text("raceId,driverId,lap,position,time,milliseconds\n" + laps)
    found = landing_rejects(spark, str(tmp_path), ["lap_times"])
    assert "InArrow" not in found._jdf.queryExecution().toString()
    assert found.count() == 2
    assert sorted(map(tuple, found.collect())) == [
        ("lap_times.csv", "milliseconds", "1900", "x"), ("lap_times.csv", "milliseconds", "7", "x"),
    ]
