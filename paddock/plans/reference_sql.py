"""Reference SQL for the models and reports, for cross-checking results with another engine.

Each ``sql/<name>.sql`` file is one SELECT written in portable analytical SQL (DuckDB dialect)
over the raw tables, registered under their raw names, and over upstream models by name.
:func:`reference_sql` inlines the upstream models as common table expressions so the statement
stands alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_STAGING = [
    "stg_circuits", "stg_constructors", "stg_drivers", "stg_races", "stg_results",
    "stg_driver_standings", "stg_constructor_standings", "stg_qualifying", "stg_pit_stops",
    "stg_status",
]
_FACT_INPUTS = [
    "stg_results", "stg_races", "stg_circuits", "stg_drivers", "stg_constructors", "stg_status",
]

# Model or report -> upstream models it selects from. Raw tables are not listed.
DEPENDS_ON: dict[str, list[str]] = {name: [] for name in _STAGING}
DEPENDS_ON.update({
    "fct_race_results": _FACT_INPUTS,
    "fct_driver_standings": ["stg_driver_standings", "stg_races", "stg_drivers"],
    "fct_constructor_standings": ["stg_constructor_standings", "stg_races", "stg_constructors"],
    "dim_drivers": ["fct_race_results"],
    "dim_drivers_all_results": ["fct_race_results"],
    "dim_constructors": ["fct_race_results"],
    "dim_circuits": ["stg_circuits", "fct_race_results"],
})
for _name in (
    "driver_season_summary", "season_overview", "career_progression", "first_win",
    "longest_win_streak", "winner_age_records", "pole_conversion", "positions_gained",
    "constructor_reliability", "status_breakdown_by_season", "dnf_cause_ranking",
    "era_constructor_dominance", "circuit_top_drivers", "fastest_circuits",
    "teammate_head_to_head", "season_results_listing", "constructor_season_summary",
):
    DEPENDS_ON[_name] = ["fct_race_results"]
DEPENDS_ON["driver_season_summary"] = ["fct_race_results", "fct_driver_standings"]
DEPENDS_ON["constructor_season_summary"] = ["fct_race_results", "fct_constructor_standings"]
for _name in ("driver_win_leaderboard", "nationality_breakdown"):
    DEPENDS_ON[_name] = ["dim_drivers"]
for _name in ("constructor_win_leaderboard", "constructor_nationality_breakdown"):
    DEPENDS_ON[_name] = ["dim_constructors"]
DEPENDS_ON["season_driver_champions"] = ["fct_driver_standings"]
DEPENDS_ON["championship_race_chart"] = ["fct_driver_standings"]
DEPENDS_ON["season_constructor_champions"] = ["fct_constructor_standings"]
DEPENDS_ON["constructor_championship_chart"] = ["fct_constructor_standings"]
DEPENDS_ON["teammate_career_duel"] = ["fct_race_results"]
DEPENDS_ON["season_points_rescored"] = ["fct_race_results", "fct_driver_standings"]
DEPENDS_ON["grid_slot_outcomes"] = ["stg_results"]
DEPENDS_ON["race_winning_margin"] = ["stg_results"]
DEPENDS_ON["check_accepted_values"] = ["stg_results"]
DEPENDS_ON["constructor_driver_roster"] = ["stg_results", "stg_races"]
DEPENDS_ON["teammate_qualifying_duel"] = ["stg_qualifying", "stg_races"]
DEPENDS_ON["qualifying_gap_to_pole"] = ["stg_qualifying"]
DEPENDS_ON["qualifying_vs_race"] = ["stg_qualifying", "stg_results"]
DEPENDS_ON["pit_stop_strategy_mix"] = ["stg_pit_stops"]
DEPENDS_ON["pit_stop_team_season"] = ["stg_pit_stops", "stg_results", "stg_races"]
DEPENDS_ON["quality_report_staging"] = list(_STAGING)
DEPENDS_ON["quality_report_marts"] = [
    "fct_race_results", "fct_driver_standings", "fct_constructor_standings", "dim_drivers",
    "dim_constructors", "dim_circuits",
]
DEPENDS_ON["quality_report"] = _STAGING + DEPENDS_ON["quality_report_marts"]
for _name in (
    "filter_not_null", "filter_flag", "group_count", "group_min_max", "count_distinct",
    "count_if", "group_sum", "group_avg", "rate_pct", "string_agg_limited", "top1_per_group",
    "sort_ascending", "safe_divide", "round_half_away",
):
    DEPENDS_ON[_name] = ["fct_race_results"]
DEPENDS_ON["preserving_left_join"] = ["stg_circuits", "fct_race_results"]
DEPENDS_ON["join_derived"] = ["stg_circuits", "fct_race_results"]
DEPENDS_ON["star_left_join"] = ["stg_results", "stg_drivers", "stg_constructors"]
DEPENDS_ON["snowflake_left_join"] = ["stg_results", "stg_races", "stg_circuits"]
DEPENDS_ON["gap_to_leader"] = ["fct_driver_standings"]
DEPENDS_ON["sort_descending"] = ["dim_drivers"]
DEPENDS_ON["qualifying_session_progression"] = ["stg_qualifying"]


def register(name: str, depends_on: list[str]) -> None:
    """Declare the upstream models of a report whose SQL file lives in ``sql/``."""
    DEPENDS_ON[name] = list(depends_on)


@cache
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _ordered_upstream(name: str) -> list[str]:
    seen: list[str] = []

    def visit(model: str) -> None:
        for dep in DEPENDS_ON.get(model, []):
            if dep not in seen:
                visit(dep)
                seen.append(dep)

    visit(name)
    return seen


def reference_sql(name: str) -> str:
    """A self-contained SELECT for ``name`` with its upstream models inlined as CTEs."""
    upstream = _ordered_upstream(name)
    if not upstream:
        return _body(name)
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in upstream)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n) AS result"


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
