"""The racing model: staging and marts composed lazily over one raw-table reader.

Every attribute is a DataFrame plan built on first access; nothing is computed until an action.
The three dimensions read ``fct_race_results`` from ``fct_reader`` when one is given (the stored
fact in a refresh), otherwise from the fact's plan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from paddock.plans import marts, staging
from paddock.sources.raw import RawReader


class RacingModel:
    def __init__(self, raw: RawReader, fct_reader: Callable[[], DataFrame] | None = None):
        self.raw = raw
        self._fct_reader = fct_reader

    @cached_property
    def stg_circuits(self) -> DataFrame:
        return staging.stg_circuits(self.raw("circuits"))

    @cached_property
    def stg_constructors(self) -> DataFrame:
        return staging.stg_constructors(self.raw("constructors"))

    @cached_property
    def stg_drivers(self) -> DataFrame:
        return staging.stg_drivers(self.raw("drivers"))

    @cached_property
    def stg_races(self) -> DataFrame:
        return staging.stg_races(self.raw("races"))

    @cached_property
    def stg_results(self) -> DataFrame:
        return staging.stg_results(self.raw("results"))

    @cached_property
    def stg_driver_standings(self) -> DataFrame:
        return staging.stg_driver_standings(self.raw("driver_standings"))

    @cached_property
    def stg_constructor_standings(self) -> DataFrame:
        return staging.stg_constructor_standings(self.raw("constructor_standings"))

    @cached_property
    def stg_qualifying(self) -> DataFrame:
        return staging.stg_qualifying(self.raw("qualifying"))

    @cached_property
    def stg_pit_stops(self) -> DataFrame:
        return staging.stg_pit_stops(self.raw("pit_stops"))

    @cached_property
    def stg_status(self) -> DataFrame:
        return staging.stg_status(self.raw("statuses"))

    def staging_view(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def fct_race_results_plan(self) -> DataFrame:
        return marts.fct_race_results(
            self.stg_results, self.stg_races, self.stg_drivers, self.stg_constructors,
            self.stg_status, self.stg_circuits,
        )

    @property
    def fct_race_results(self) -> DataFrame:
        if self._fct_reader is not None:
            return self._fct_reader()
        return self.fct_race_results_plan

    @cached_property
    def fct_driver_standings(self) -> DataFrame:
        return marts.fct_driver_standings(
            self.stg_driver_standings, self.stg_races, self.stg_drivers
        )

    @cached_property
    def fct_constructor_standings(self) -> DataFrame:
        return marts.fct_constructor_standings(
            self.stg_constructor_standings, self.stg_races, self.stg_constructors
        )

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return marts.dim_drivers(self.fct_race_results)

    @cached_property
    def dim_drivers_all_results(self) -> DataFrame:
        return marts.dim_drivers(self.fct_race_results, classified_only=False)

    @cached_property
    def dim_constructors(self) -> DataFrame:
        return marts.dim_constructors(self.fct_race_results)

    @cached_property
    def dim_circuits(self) -> DataFrame:
        return marts.dim_circuits(self.stg_circuits, self.fct_race_results)
