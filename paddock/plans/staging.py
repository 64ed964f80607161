"""Staging models: one row-preserving projection per raw table.

Staging renames columns into one naming scheme, turns the missing-value marker into NULL where a
column needs it, parses dates leniently and casts numbers strictly. It never filters or
deduplicates, so each view has exactly the rows of its raw table.

Each model is a SQL select list. DataFrame plans use it as it is, and views kept in the catalog are
made of the same text, so both always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.functions.cleaning import DECIMAL_TEXT, MISSING_MARKER, WHOLE_TEXT, YMD_TEXT


def _listed(column: str) -> str:
    """The column with the missing-value marker turned into NULL."""
    return f"nullif(`{column}`, r'{MISSING_MARKER}')"


def _strict(column: str, type_name: str, pattern: str) -> str:
    """The column as a number; text that isn't one fails the job, whatever the session's ANSI setting."""
    text = _listed(column)
    value = f"if({text} RLIKE r'{pattern}', try_cast({text} AS {type_name}), NULL)"
    failure = f"CAST(raise_error(concat('not a valid {type_name}: ', {text})) AS {type_name})"
    return f"CASE WHEN {text} IS NULL OR {value} IS NOT NULL THEN {value} ELSE {failure} END"


def _date(column: str) -> str:
    """The column read as year-month-day, leniently; anything else is NULL."""
    text = f"trim({_listed(column)})"
    return f"if({text} RLIKE r'{YMD_TEXT}', try_to_date({text}, 'yyyy-M-d'), NULL)"


def _standings(id_column: str, who: str) -> dict[str, str]:
    return {
        "standing_id": id_column,
        "race_id": "raceId",
        f"{who}_id": f"{who}Id",
        "cumulative_points": "points",
        "championship_position": "`position`",
        "position_text": "positionText",
        "cumulative_wins": "wins",
    }


# Staging view name -> (raw table it reads, output column -> SQL expression over the raw columns).
STAGING_SELECTS: dict[str, tuple[str, dict[str, str]]] = {
    "stg_circuits": ("circuits", {
        "circuit_id": "circuitId",
        "circuit_ref": "circuitRef",
        "circuit_name": "name",
        "city": "location",
        "country": "country",
        "latitude": "lat",
        "longitude": "lng",
        "altitude_metres": _listed("alt"),
        "wikipedia_url": "url",
    }),
    "stg_constructors": ("constructors", {
        "constructor_id": "constructorId",
        "constructor_ref": "constructorRef",
        "constructor_name": "name",
        "constructor_nationality": "nationality",
        "wikipedia_url": "url",
    }),
    "stg_drivers": ("drivers", {
        "driver_id": "driverId",
        "driver_ref": "driverRef",
        "driver_code": _listed("code"),
        "permanent_number": _listed("number"),
        "first_name": "forename",
        "last_name": "surname",
        "full_name": "forename || ' ' || surname",
        "date_of_birth": _date("dob"),
        "nationality": "nationality",
        "wikipedia_url": "url",
    }),
    "stg_races": ("races", {
        "race_id": "raceId",
        "season_year": "`year`",
        "race_round": "`round`",
        "circuit_id": "circuitId",
        "race_name": "name",
        "race_date": _date("date"),
        "race_time_utc": _listed("time"),
        "wikipedia_url": "url",
    }),
    "stg_results": ("results", {
        "result_id": "resultId",
        "race_id": "raceId",
        "driver_id": "driverId",
        "constructor_id": "constructorId",
        "status_id": "statusId",
        "grid_position": "grid",
        "finish_position": _strict("position", "bigint", WHOLE_TEXT),
        "position_text": "positionText",
        "position_order": "positionOrder",
        "points_scored": "points",
        "laps_completed": "laps",
        "finish_time": _listed("time"),
        "finish_milliseconds": _strict("milliseconds", "bigint", WHOLE_TEXT),
        "fastest_lap_number": _strict("fastestLap", "bigint", WHOLE_TEXT),
        "fastest_lap_rank": _strict("rank", "bigint", WHOLE_TEXT),
        "fastest_lap_time": _listed("fastestLapTime"),
        "fastest_lap_speed_kph": _strict("fastestLapSpeed", "double", DECIMAL_TEXT),
        "is_winner": "positionOrder = 1",
        "is_podium": "positionOrder <= 3",
        "is_pole_position": "grid = 1",
        "is_points_finish": "points > 0",
        "is_dnf": f"{_listed('position')} IS NULL",
    }),
    "stg_driver_standings": ("driver_standings", _standings("driverStandingsId", "driver")),
    "stg_constructor_standings": ("constructor_standings", _standings("constructorStandingsId", "constructor")),
    "stg_qualifying": ("qualifying", {
        "qualify_id": "qualifyId",
        "race_id": "raceId",
        "driver_id": "driverId",
        "constructor_id": "constructorId",
        "car_number": "number",
        "qualifying_position": "`position`",
        "q1_time": _listed("q1"),
        "q2_time": _listed("q2"),
        "q3_time": _listed("q3"),
    }),
    "stg_pit_stops": ("pit_stops", {
        "race_id": "raceId",
        "driver_id": "driverId",
        "stop_number": "stop",
        "lap_number": "lap",
        "stop_time_of_day": "`time`",
        "stop_duration": _listed("duration"),
        "stop_milliseconds": "nullif(milliseconds, 0)",
    }),
    "stg_status": ("statuses", {"status_id": "statusId", "status_description": "status"}),
}


def staging_select(name: str) -> list[str]:
    """The select list of a staging model."""
    return [f"{expression} AS `{column}`" for column, expression in STAGING_SELECTS[name][1].items()]


def stg_circuits(circuits: DataFrame) -> DataFrame:
    """Circuits renamed; altitude keeps its text with the marker turned into NULL."""
    return circuits.selectExpr(*staging_select("stg_circuits"))


def stg_constructors(constructors: DataFrame) -> DataFrame:
    """Teams renamed; values unchanged."""
    return constructors.selectExpr(*staging_select("stg_constructors"))


def stg_drivers(drivers: DataFrame) -> DataFrame:
    """Drivers with code and number cleaned (number stays text), a full name and a birth date."""
    return drivers.selectExpr(*staging_select("stg_drivers"))


def stg_races(races: DataFrame) -> DataFrame:
    """Races with a parsed date and cleaned start time; session schedule columns dropped."""
    return races.selectExpr(*staging_select("stg_races"))


def stg_results(results: DataFrame) -> DataFrame:
    """Typed results with the five outcome flags.

    Number casts are strict: text other than the marker that is not a number fails the job
    (ANSI casts). ``is_winner`` and ``is_podium`` follow the full finishing order, ``is_dnf`` is
    true when no classified position was given, whatever the status says.
    """
    return results.selectExpr(*staging_select("stg_results"))


def stg_driver_standings(driver_standings: DataFrame) -> DataFrame:
    """Driver standings renamed; cumulative values as delivered."""
    return driver_standings.selectExpr(*staging_select("stg_driver_standings"))


def stg_constructor_standings(constructor_standings: DataFrame) -> DataFrame:
    """Team standings renamed; cumulative values as delivered."""
    return constructor_standings.selectExpr(*staging_select("stg_constructor_standings"))


def stg_qualifying(qualifying: DataFrame) -> DataFrame:
    """Qualifying renamed; the three session times keep their text with the marker as NULL."""
    return qualifying.selectExpr(*staging_select("stg_qualifying"))


def stg_pit_stops(pit_stops: DataFrame) -> DataFrame:
    """Pit stops renamed; duration marker to NULL and a zero stop time treated as unknown."""
    return pit_stops.selectExpr(*staging_select("stg_pit_stops"))


def stg_status(statuses: DataFrame) -> DataFrame:
    """Finishing-status lookup renamed."""
    return statuses.selectExpr(*staging_select("stg_status"))


# Staging view name -> (builder, raw table it reads).
STAGING_MODELS = {
    "stg_circuits": (stg_circuits, "circuits"),
    "stg_constructors": (stg_constructors, "constructors"),
    "stg_drivers": (stg_drivers, "drivers"),
    "stg_races": (stg_races, "races"),
    "stg_results": (stg_results, "results"),
    "stg_driver_standings": (stg_driver_standings, "driver_standings"),
    "stg_constructor_standings": (stg_constructor_standings, "constructor_standings"),
    "stg_qualifying": (stg_qualifying, "qualifying"),
    "stg_pit_stops": (stg_pit_stops, "pit_stops"),
    "stg_status": (stg_status, "statuses"),
}
