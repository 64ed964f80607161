"""Named jobs: each takes a session and the folder holding the raw tables and returns a DataFrame.

The folder holds one Parquet table per raw table (``<root>/<name>.parquet``). Jobs compose the
staging and mart plans of :class:`paddock.plans.model.RacingModel` with the report plans; no job
collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import audits, building_blocks, careers, laps, ratings
from paddock.plans.model import RacingModel
from paddock.plans.quality_report import MART_CHECKS, STAGING_CHECKS, quality_report
from paddock.session import reusable
from paddock.sources.raw import folder_reader


def model(spark: SparkSession, root: str) -> RacingModel:
    """The racing model over the raw Parquet tables of one folder."""
    return RacingModel(folder_reader(spark, root))


# Staging views ---------------------------------------------------------------------------------

def stg_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Circuits renamed; altitude keeps its text with the marker turned into NULL."""
    return model(spark, root).stg_circuits


def stg_constructors(spark: SparkSession, root: str) -> DataFrame:
    """Teams renamed; values unchanged."""
    return model(spark, root).stg_constructors


def stg_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers with code and number cleaned (number stays text), a full name and a birth date."""
    return model(spark, root).stg_drivers


def stg_races(spark: SparkSession, root: str) -> DataFrame:
    """Races with a parsed date and cleaned start time; session schedule columns dropped."""
    return model(spark, root).stg_races


def stg_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed results with the five outcome flags."""
    return model(spark, root).stg_results


def stg_driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings renamed; cumulative values as delivered."""
    return model(spark, root).stg_driver_standings


def stg_constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Team standings renamed; cumulative values as delivered."""
    return model(spark, root).stg_constructor_standings


def stg_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying renamed; the three session times keep their text with the marker as NULL."""
    return model(spark, root).stg_qualifying


def stg_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops renamed; duration marker to NULL and a zero stop time treated as unknown."""
    return model(spark, root).stg_pit_stops


def stg_status(spark: SparkSession, root: str) -> DataFrame:
    """Finishing-status lookup renamed."""
    return model(spark, root).stg_status


# Marts -----------------------------------------------------------------------------------------

def fct_race_results(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per result with race, circuit, driver, team, status and era attached."""
    return model(spark, root).fct_race_results


def fct_driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Driver standing after each race with race and driver context and the gap to the leader."""
    return model(spark, root).fct_driver_standings


def fct_constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Team standing after each race with race and team context and the gap to the leader."""
    return model(spark, root).fct_constructor_standings


def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Career statistics per driver over classified finishes only."""
    return model(spark, root).dim_drivers


def dim_drivers_all_results(spark: SparkSession, root: str) -> DataFrame:
    """Career statistics per driver over every result, retirements included."""
    return model(spark, root).dim_drivers_all_results


def dim_constructors(spark: SparkSession, root: str) -> DataFrame:
    """Career statistics per team over all its results; teams without results are absent."""
    return model(spark, root).dim_constructors


def dim_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit with its hosting record and most successful driver and team."""
    return model(spark, root).dim_circuits


# Season, career and team reports ---------------------------------------------------------------


# Season shown by the single-season reports when none is given.
DEFAULT_SEASON = 2024


def driver_win_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All-time top drivers by wins, then podiums, then id (NULLs last)."""
    return careers.driver_win_leaderboard(model(spark, root).dim_drivers)


def constructor_win_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All-time top teams by wins, then podiums, then id (NULLs last)."""
    return careers.constructor_win_leaderboard(model(spark, root).dim_constructors)


def nationality_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Drivers, winners, wins, podiums and points per driver nationality (exact text groups)."""
    return careers.nationality_breakdown(model(spark, root).dim_drivers)


def constructor_nationality_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Teams, winning teams, wins and points per team nationality."""
    return careers.constructor_nationality_breakdown(model(spark, root).dim_constructors)


def driver_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and season: starts, wins, podiums, retirements, points, best and final place."""
    m = model(spark, root)
    return careers.driver_season_summary(m.fct_race_results, m.fct_driver_standings)


def constructor_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: entries, cars, wins, one-two finishes, points and final place."""
    m = model(spark, root)
    return careers.constructor_season_summary(m.fct_race_results, m.fct_constructor_standings)


def season_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per season: races, entries, distinct winners and winning teams, average field size."""
    return careers.season_overview(model(spark, root).fct_race_results)


def career_progression(spark: SparkSession, root: str) -> DataFrame:
    """Running career totals of results, wins, podiums and points after every result."""
    return careers.career_progression(model(spark, root).fct_race_results)


def first_win(spark: SparkSession, root: str) -> DataFrame:
    """Each winner's first win, the starts it took, and the age on that day."""
    return careers.first_win(model(spark, root).fct_race_results)


def longest_win_streak(spark: SparkSession, root: str) -> DataFrame:
    """Each winner's longest run of consecutive won starts, crossing seasons."""
    return careers.longest_win_streak(model(spark, root).fct_race_results)


def winner_age_records(spark: SparkSession, root: str) -> DataFrame:
    """The youngest and oldest race winners by age on race day."""
    return careers.winner_age_records(model(spark, root).fct_race_results)


def pole_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Poles and wins from pole per driver."""
    return careers.pole_conversion(model(spark, root).fct_race_results)


def positions_gained(spark: SparkSession, root: str) -> DataFrame:
    """Places gained from grid to finish per driver over classified finishes from the grid."""
    return careers.positions_gained(model(spark, root).fct_race_results)


def grid_slot_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Win, podium and retirement rates by starting grid slot."""
    return careers.grid_slot_outcomes(model(spark, root).stg_results)


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Retirement rate and most frequent retirement cause per team and season."""
    return careers.constructor_reliability(model(spark, root).fct_race_results)


def status_breakdown_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Results per finishing status and season with the status's share of the season."""
    return careers.status_breakdown_by_season(model(spark, root).fct_race_results)


def dnf_cause_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent causes of not finishing in each era."""
    return careers.dnf_cause_ranking(model(spark, root).fct_race_results)


def era_constructor_dominance(spark: SparkSession, root: str) -> DataFrame:
    """Wins, share of wins and rank per team within each era."""
    return careers.era_constructor_dominance(model(spark, root).fct_race_results)


def circuit_top_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The drivers with most wins at each circuit, by driver id."""
    return careers.circuit_top_drivers(model(spark, root).fct_race_results)


def fastest_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Circuits ranked by the mean reported fastest-lap speed of their results."""
    return careers.fastest_circuits(model(spark, root).fct_race_results)


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Race-by-race finishing duels between team-mates per team and season."""
    return careers.teammate_head_to_head(model(spark, root).fct_race_results)


def teammate_qualifying_duel(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying duels between team-mates per team and season."""
    m = model(spark, root)
    return careers.teammate_qualifying_duel(m.stg_qualifying, m.stg_races)


def race_winning_margin(spark: SparkSession, root: str) -> DataFrame:
    """Finishing-time gap between winner and runner-up of every race with both times."""
    return careers.race_winning_margin(model(spark, root).stg_results)


def constructor_driver_roster(spark: SparkSession, root: str) -> DataFrame:
    """Sorted driver ids per team and season (a race with several seasons counts in each)."""
    m = model(spark, root)
    return careers.constructor_driver_roster(m.stg_results, m.stg_races)


def season_results_listing(spark: SparkSession, root: str, season_year: int = DEFAULT_SEASON
                           ) -> DataFrame:
    """One season's results in presentation order, numbered 1, 2, ..."""
    return careers.season_results_listing(model(spark, root).fct_race_results, season_year)


def season_driver_champions(spark: SparkSession, root: str) -> DataFrame:
    """Each season's drivers' champion from the standings after its last race."""
    return careers.season_driver_champions(model(spark, root).fct_driver_standings)


def season_constructor_champions(spark: SparkSession, root: str) -> DataFrame:
    """Each season's constructors' champion from the team standings after its last race."""
    return careers.season_constructor_champions(model(spark, root).fct_constructor_standings)


def championship_race_chart(spark: SparkSession, root: str, season_year: int = DEFAULT_SEASON
                            ) -> DataFrame:
    """Points after every round of one season for that season's final top drivers."""
    return careers.championship_race_chart(model(spark, root).fct_driver_standings, season_year)


# Lap timing, qualifying and pit stops -----------------------------------------------------------

def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """The fastest timed lap of every race, who set it, on which lap, and the laps timed."""
    return laps.fastest_lap_per_race(model(spark, root).raw("lap_times"))


def circuit_lap_record(spark: SparkSession, root: str) -> DataFrame:
    """The fastest timed race lap ever at every circuit, with driver, race, lap and season."""
    raw = model(spark, root).raw
    return laps.circuit_lap_record(raw("lap_times"), raw("races"))


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Laps and races led per driver and season."""
    raw = model(spark, root).raw
    return laps.laps_led(raw("lap_times"), raw("races"))


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places gained and lost lap by lap, per driver and race."""
    return laps.lap_position_changes(model(spark, root).raw("lap_times"))


def rolling_lap_pace(spark: SparkSession, root: str) -> DataFrame:
    """Rolling mean lap time over the current and previous ``span - 1`` lap numbers."""
    return laps.rolling_lap_pace(model(spark, root).raw("lap_times"))


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and best of racing laps per driver and race, without lap 1 and pit laps."""
    raw = model(spark, root).raw
    return laps.lap_time_consistency(raw("lap_times"), raw("pit_stops"))


def gap_to_leader_by_lap(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's cumulative race time and gap to the quickest one after every lap."""
    return laps.gap_to_leader_by_lap(model(spark, root).raw("lap_times"))


def lead_changes_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Lead changes, laps with a leader and distinct leaders per race."""
    return laps.lead_changes_per_race(model(spark, root).raw("lap_times"))


def driver_lap_totals(spark: SparkSession, root: str) -> DataFrame:
    """Career timed laps, races with timing, total time and best lap per driver."""
    return laps.driver_lap_totals(model(spark, root).raw("lap_times"))


def lap_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time per season."""
    raw = model(spark, root).raw
    return laps.lap_time_quantiles_approx(raw("lap_times"), raw("races"))


def distinct_drivers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct drivers and teams per season with HyperLogLog++ sketches."""
    raw = model(spark, root).raw
    return laps.distinct_drivers_approx(raw("results"), raw("races"))


def qualifying_gap_to_pole(spark: SparkSession, root: str) -> DataFrame:
    """Each qualifier's best session time and gap to the fastest qualifier of the race."""
    return laps.qualifying_gap_to_pole(model(spark, root).stg_qualifying)


def qualifying_vs_race(spark: SparkSession, root: str) -> DataFrame:
    """Average qualifying and finishing position per driver over races with both."""
    m = model(spark, root)
    return laps.qualifying_vs_race(m.stg_qualifying, m.stg_results)


def pit_stop_strategy_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many drivers made one, two, three or more stops in each race."""
    return laps.pit_stop_strategy_mix(model(spark, root).stg_pit_stops)


def pit_stop_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Stop counts and stop-time statistics per team and season."""
    m = model(spark, root)
    return laps.pit_stop_team_season(m.stg_pit_stops, m.stg_results, m.stg_races)


def weekend_format_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season, race weekends listing practice, qualifying, sprint and a start time."""
    return laps.weekend_format_by_season(model(spark, root).raw("races"))


# Raw-data audits and quality checks ------------------------------------------------------------

def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reference: child rows and values pointing to no parent row, and NULL child rows."""
    return audits.orphan_reference_report(model(spark, root).raw)


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: rows, NULLs, missing-value markers, blank and padded texts."""
    return audits.missing_value_profile(model(spark, root).raw)


def date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Birth dates and race dates that are present but not readable as calendar dates."""
    raw = model(spark, root).raw
    return audits.date_parse_failures(raw("drivers"), raw("races"))


def raw_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: repeated natural keys, excess rows, exact repeats and conflicting keys."""
    return audits.raw_key_duplicates(model(spark, root).raw)


def driver_standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered driver standings whose points or wins disagree with the season's results so far."""
    raw = model(spark, root).raw
    return audits.driver_standings_reconciliation(
        raw("driver_standings"), raw("results"), raw("races")
    )


def constructor_standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered team standings whose points disagree with the season's race points so far."""
    raw = model(spark, root).raw
    return audits.constructor_standings_reconciliation(
        raw("constructor_standings"), raw("constructor_results"), raw("races")
    )


def standings_rank_check(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings whose position contradicts the points order within the same race."""
    return audits.standings_rank_check(model(spark, root).raw("driver_standings"))


def fastest_lap_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported fastest laps in results that lap-by-lap timing does not confirm."""
    raw = model(spark, root).raw
    return audits.fastest_lap_consistency_check(raw("results"), raw("lap_times"))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Finishing-position texts outside the accepted list, with their row counts."""
    return audits.position_text_accepted_values(model(spark, root).stg_results)


def _models(m: RacingModel, names) -> dict[str, DataFrame]:
    return {name: getattr(m, name) for name in names}


def quality_report_staging(spark: SparkSession, root: str) -> DataFrame:
    """The 33 declared checks on the staging views, one row per check."""
    m = model(spark, root)
    return quality_report(_models(m, STAGING_CHECKS), STAGING_CHECKS)


def _model_with_shared_fact(spark: SparkSession, root: str) -> RacingModel:
    """A model whose result fact is computed once for the several marts that read it."""
    m = model(spark, root)
    fact = reusable(m.fct_race_results_plan)
    return RacingModel(m.raw, fct_reader=lambda: fact)


def quality_report_marts(spark: SparkSession, root: str) -> DataFrame:
    """The 21 declared checks on the marts, one row per check."""
    m = _model_with_shared_fact(spark, root)
    return quality_report(_models(m, MART_CHECKS), MART_CHECKS)


def quality_report_all(spark: SparkSession, root: str) -> DataFrame:
    """All 54 declared checks over staging views and marts in one report."""
    m = _model_with_shared_fact(spark, root)
    checks = {**STAGING_CHECKS, **MART_CHECKS}
    return quality_report(_models(m, checks), checks)


# Building blocks over whole tables ---------------------------------------------------------------

def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Team columns kept, reordered and renamed into the staging naming scheme."""
    return building_blocks.team_columns_renamed(model(spark, root).raw("constructors"))


def comparison_flags(spark: SparkSession, root: str) -> DataFrame:
    """Winner, podium, pole and points-finish flags from raw results; NULL in gives NULL out."""
    return building_blocks.comparison_flags(model(spark, root).raw("results"))


def missing_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each result has no classified position (NULL or the marker); never NULL."""
    return building_blocks.missing_flag(model(spark, root).raw("results"))


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Classified finishes only: results with a finish position."""
    return building_blocks.filter_not_null(model(spark, root).fct_race_results)


def filter_flag(spark: SparkSession, root: str) -> DataFrame:
    """Winning results only; false and NULL flags are dropped."""
    return building_blocks.filter_flag(model(spark, root).fct_race_results)


def range_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each race's season labelled with its era; years outside every era give NULL."""
    return building_blocks.range_bucket(model(spark, root).raw("races"))


def star_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Results with driver and team names attached; orphans keep their row with NULL names."""
    m = model(spark, root)
    return building_blocks.star_left_join(m.stg_results, m.stg_drivers, m.stg_constructors)


def snowflake_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Results with their circuit found through the race; the circuit id comes from the circuit."""
    m = model(spark, root)
    return building_blocks.snowflake_left_join(m.stg_results, m.stg_races, m.stg_circuits)


def preserving_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit with its race count; unused circuits keep 0 and NULL first and last years."""
    m = model(spark, root)
    return building_blocks.preserving_left_join(m.stg_circuits, m.fct_race_results)


def join_derived(spark: SparkSession, root: str) -> DataFrame:
    """Circuits with two one-row-per-circuit results attached: race count and top winner name."""
    m = model(spark, root)
    return building_blocks.join_derived(m.stg_circuits, m.fct_race_results)


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Wins per circuit and winner name; NULL keys form their own groups."""
    return building_blocks.group_count(model(spark, root).fct_race_results)


def group_min_max(spark: SparkSession, root: str) -> DataFrame:
    """First and last season and best finish per driver; NULLs are skipped."""
    return building_blocks.group_min_max(model(spark, root).fct_race_results)


def count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct seasons, races and teams per driver in one aggregation."""
    return building_blocks.count_distinct(model(spark, root).fct_race_results)


def count_if(spark: SparkSession, root: str) -> DataFrame:
    """Wins, podiums and poles per driver; 0 when there are none."""
    return building_blocks.count_if(model(spark, root).fct_race_results)


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Total points per driver, rounded to one place."""
    return building_blocks.group_sum(model(spark, root).fct_race_results)


def group_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean points per result row per driver, rounded to two places."""
    return building_blocks.group_avg(model(spark, root).fct_race_results)


def rate_pct(spark: SparkSession, root: str) -> DataFrame:
    """Wins per distinct race, as a percentage rounded to one place; may exceed 100."""
    return building_blocks.rate_pct_per_driver(model(spark, root).fct_race_results)


def string_agg_limited(spark: SparkSession, root: str) -> DataFrame:
    """The first ten distinct team names of each driver in code-point order."""
    return building_blocks.string_agg_limited(model(spark, root).fct_race_results)


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Each standing's points gap to the race's leader by position."""
    return building_blocks.gap_to_leader(model(spark, root).fct_driver_standings)


def top1_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The winner name with most wins at each circuit (ties to the smallest name, NULL last)."""
    return building_blocks.top1_per_group(model(spark, root).fct_race_results)


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """All results in season, round and finishing order (retirements first in each race)."""
    return building_blocks.sort_ascending(model(spark, root).fct_race_results)


def sort_descending(spark: SparkSession, root: str) -> DataFrame:
    """All drivers in leaderboard order: wins, then podiums, descending."""
    return building_blocks.sort_descending(model(spark, root).dim_drivers)


def nullif_marker(spark: SparkSession, root: str) -> DataFrame:
    """The seven result text columns with the missing-value marker turned into NULL."""
    return building_blocks.nullif_marker_columns(model(spark, root).raw("results"))


def nullif_zero(spark: SparkSession, root: str) -> DataFrame:
    """Pit-stop times with 0 (unknown) turned into NULL."""
    return building_blocks.nullif_zero_column(model(spark, root).raw("pit_stops"))


def cast_long(spark: SparkSession, root: str) -> DataFrame:
    """Result position, time, fastest lap and rank as strict integers (junk fails the job)."""
    return building_blocks.cast_long_columns(model(spark, root).raw("results"))


def cast_double(spark: SparkSession, root: str) -> DataFrame:
    """Fastest-lap speed as a strict double (junk fails the job)."""
    return building_blocks.cast_double_column(model(spark, root).raw("results"))


def cast_string(spark: SparkSession, root: str) -> DataFrame:
    """Circuit altitude kept as text, with the marker turned into NULL."""
    return building_blocks.cast_string_column(model(spark, root).raw("circuits"))


def safe_parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Birth dates and race dates read leniently; unreadable text gives NULL."""
    raw = model(spark, root).raw
    return building_blocks.safe_parse_date_columns(raw("drivers"), raw("races"))


def concat_name(spark: SparkSession, root: str) -> DataFrame:
    """Driver full names; NULL when either part is NULL."""
    return building_blocks.concat_name(model(spark, root).raw("drivers"))


def safe_divide(spark: SparkSession, root: str) -> DataFrame:
    """Points per distinct race per driver, unrounded; NULL when there are no races."""
    return building_blocks.safe_divide_per_driver(model(spark, root).fct_race_results)


def round_half_away(spark: SparkSession, root: str) -> DataFrame:
    """Mean points per driver rounded to 1 and 2 places, halves away from zero."""
    return building_blocks.round_half_away_per_driver(model(spark, root).fct_race_results)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Result ids delivered more than once, with their row counts."""
    return building_blocks.duplicate_result_ids(model(spark, root).raw("results"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Result rows whose team id is NULL."""
    return building_blocks.results_without_team(model(spark, root).raw("results"))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Result rows whose driver id matches no driver."""
    raw = model(spark, root).raw
    return building_blocks.results_with_unknown_driver(raw("results"), raw("drivers"))


# Further lap and qualifying views ---------------------------------------------------------------

def qualifying_session_progression(spark: SparkSession, root: str) -> DataFrame:
    """Per race: drivers with a time in each qualifying session and the mean gain between them."""
    return laps.qualifying_session_progression(model(spark, root).stg_qualifying)


def circuit_lap_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per circuit: timed laps, races with timing, fastest lap, median and 90th percentile."""
    raw = model(spark, root).raw
    return laps.circuit_lap_time_profile(raw("lap_times"), raw("races"))


def lap_time_outliers_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: timed laps, median lap, laps slower than 1.5 times it, slowest."""
    return laps.lap_time_outliers_by_race(model(spark, root).raw("lap_times"))


def pit_stop_loss_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Per circuit: time lost per pit stop, from the laps into and out of the pit lane."""
    raw = model(spark, root).raw
    return laps.pit_stop_loss_by_circuit(raw("lap_times"), raw("pit_stops"), raw("races"))


def constructor_championship_chart(spark: SparkSession, root: str, season_year: int = DEFAULT_SEASON
                                   ) -> DataFrame:
    """Points after every round of one season for that season's final top teams."""
    return careers.constructor_championship_chart(
        model(spark, root).fct_constructor_standings, season_year
    )


def teammate_career_duel(spark: SparkSession, root: str) -> DataFrame:
    """Career-long finishing duels between any two drivers who were ever team-mates."""
    return careers.teammate_career_duel(model(spark, root).fct_race_results)


def season_points_rescored(spark: SparkSession, root: str) -> DataFrame:
    """Every season rescored with today's points, next to the official final position."""
    m = model(spark, root)
    return careers.season_points_rescored(m.fct_race_results, m.fct_driver_standings)


def driver_strength_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Drivers of all eras scored by the team-mates they beat, where beating a strong one counts more."""
    fact = reusable(model(spark, root).fct_race_results)
    return ratings.driver_strength_ranking(fact, careers.teammate_career_duel(fact))


def podium_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's chance of a podium from 2020 on, learned from earlier seasons."""
    read = folder_reader(spark, root)
    return ratings.podium_forecast(read("results"), read("races"))


def title_race_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season: lead changes, leaders, and from which round the champion led to the end."""
    return careers.title_race_summary(model(spark, root).fct_driver_standings)
