"""Declared column lists and types of the twelve raw tables, in landing-file order.

Integers are ``bigint``, points and coordinates ``double`` and everything else text, because the
missing-value marker ``\\N`` must survive the raw layer untouched.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType

_TYPES: dict[str, DataType] = {"BIGINT": LongType(), "DOUBLE": DoubleType(), "STRING": StringType()}


def _struct(columns: str) -> StructType:
    """A nullable struct from ``"name TYPE, name TYPE"`` using the three raw column types."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

RAW_SCHEMAS: dict[str, StructType] = {
    name: _struct(ddl)
    for name, ddl in {
        "circuits": (
            "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt STRING, url STRING"
        ),
        "statuses": "statusId BIGINT, status STRING",
        "drivers": (
            "driverId BIGINT, driverRef STRING, number STRING, code STRING, forename STRING, "
            "surname STRING, dob STRING, nationality STRING, url STRING"
        ),
        "constructors": (
            "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
        ),
        "races": (
            "raceId BIGINT, year BIGINT, round BIGINT, circuitId BIGINT, name STRING, date STRING, "
            "time STRING, url STRING, fp1_date STRING, fp1_time STRING, fp2_date STRING, "
            "fp2_time STRING, fp3_date STRING, fp3_time STRING, quali_date STRING, "
            "quali_time STRING, sprint_date STRING, sprint_time STRING"
        ),
        "results": (
            "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number STRING, "
            "grid BIGINT, position STRING, positionText STRING, positionOrder BIGINT, "
            "points DOUBLE, laps BIGINT, time STRING, milliseconds STRING, fastestLap STRING, "
            "rank STRING, fastestLapTime STRING, fastestLapSpeed STRING, statusId BIGINT"
        ),
        "driver_standings": (
            "driverStandingsId BIGINT, raceId BIGINT, driverId BIGINT, points DOUBLE, "
            "position BIGINT, positionText STRING, wins BIGINT"
        ),
        "constructor_standings": (
            "constructorStandingsId BIGINT, raceId BIGINT, constructorId BIGINT, points DOUBLE, "
            "position BIGINT, positionText STRING, wins BIGINT"
        ),
        "constructor_results": (
            "constructorResultsId BIGINT, raceId BIGINT, constructorId BIGINT, points DOUBLE, "
            "status STRING"
        ),
        "qualifying": (
            "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
            "number BIGINT, position BIGINT, q1 STRING, q2 STRING, q3 STRING"
        ),
        "pit_stops": (
            "raceId BIGINT, driverId BIGINT, stop BIGINT, lap BIGINT, time STRING, "
            "duration STRING, milliseconds BIGINT"
        ),
        "lap_times": (
            "raceId BIGINT, driverId BIGINT, lap BIGINT, position BIGINT, time STRING, "
            "milliseconds BIGINT"
        ),
    }.items()
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Natural grain of each raw table: the columns that identify one delivered row.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "circuits": ("circuitId",),
    "statuses": ("statusId",),
    "drivers": ("driverId",),
    "constructors": ("constructorId",),
    "races": ("raceId",),
    "results": ("resultId",),
    "driver_standings": ("driverStandingsId",),
    "constructor_standings": ("constructorStandingsId",),
    "constructor_results": ("constructorResultsId",),
    "qualifying": ("qualifyId",),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}
