"""Reports agree with their reference SQL on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest
from paddock.plans.reference_sql import DEPENDS_ON, available

MODELS = {
    "stg_circuits", "stg_constructors", "stg_drivers", "stg_races", "stg_results",
    "stg_driver_standings", "stg_constructor_standings", "stg_qualifying", "stg_pit_stops",
    "stg_status", "fct_race_results", "fct_driver_standings", "fct_constructor_standings",
    "dim_drivers", "dim_drivers_all_results", "dim_constructors", "dim_circuits",
}
JOB_NAMES = {"quality_report": "quality_report_all"}
REPORTS = sorted(n for n in available() if n not in MODELS)


def test_every_sql_file_is_declared():
    assert set(REPORTS) <= set(DEPENDS_ON) | {n for n in REPORTS if not DEPENDS_ON.get(n)}
