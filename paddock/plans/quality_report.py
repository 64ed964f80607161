"""The declared data checks on staging views and marts, evaluated as one report.

Each model's NULL checks are counted in a single aggregation; uniqueness is one grouped count per
column and each relationship check an anti-join over distinct keys. The report always has one row
per declared check; :func:`enforce` turns any failure into an error after the report exists.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators import count_relationship_failures, count_unique_failures

# Per model: columns that must be unique (and are also checked for NULLs), columns that must
# not be NULL, and (column, parent model, parent column) references.
STAGING_CHECKS: dict[str, dict] = {
    "stg_circuits": {"unique": ["circuit_id"], "not_null": ["circuit_name", "country"]},
    "stg_constructors": {"unique": ["constructor_id"], "not_null": ["constructor_name"]},
    "stg_drivers": {"unique": ["driver_id"], "not_null": ["full_name", "nationality"]},
    "stg_races": {"unique": ["race_id"], "not_null": ["season_year", "circuit_id"]},
    "stg_results": {
        "unique": ["result_id"],
        "not_null": ["race_id", "driver_id", "constructor_id"],
        "relationships": [
            ("race_id", "stg_races", "race_id"),
            ("driver_id", "stg_drivers", "driver_id"),
            ("constructor_id", "stg_constructors", "constructor_id"),
        ],
    },
    "stg_driver_standings": {"unique": ["standing_id"]},
    "stg_constructor_standings": {"unique": ["standing_id"]},
    "stg_qualifying": {"unique": ["qualify_id"]},
    "stg_pit_stops": {"not_null": ["race_id", "driver_id"]},
    "stg_status": {"unique": ["status_id"]},
}

MART_CHECKS: dict[str, dict] = {
    "fct_race_results": {
        "unique": ["result_id"],
        "not_null": ["race_id", "driver_id", "season_year", "points_scored"],
    },
    "fct_driver_standings": {
        "unique": ["standing_id"], "not_null": ["season_year", "championship_position"],
    },
    "fct_constructor_standings": {"unique": ["standing_id"]},
    "dim_drivers": {"unique": ["driver_id"], "not_null": ["total_wins", "total_races"]},
    "dim_constructors": {"unique": ["constructor_id"]},
    "dim_circuits": {"unique": ["circuit_id"], "not_null": ["circuit_name"]},
}


class QualityCheckFailed(RuntimeError):
    """Raised after a report is produced when any declared check failed."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        names = ", ".join(f"{m}.{c} {k} ({n})" for m, c, k, n in failed)
        super().__init__(f"{len(failed)} data checks failed: {names}")


def _model_counts(model: str, df: DataFrame, unique: list[str], not_null: list[str]) -> DataFrame:
    """Failures of a model's unique and NULL checks from a single aggregation pass.

    Rows are grouped by the first unique column: groups with more than one row are its
    duplicates, the NULL group's size is its NULL count, and the NULL counts of the other columns
    are summed over the groups. Further unique columns get their own grouped count.
    """
    checks: list[tuple[str, str, Column]] = []
    if unique:
        key = unique[0]
        others = [c for c in not_null if c != key]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in others],
        )
        checks.append((key, "unique", F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1))))
        checks.append((key, "not_null", F.sum(F.when(F.col(key).isNull(), F.col("__n")))))
        checks += [(c, "not_null", F.sum(f"__null_{c}")) for c in others]
        source = per_key
    else:
        checks += [(c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]
        source = df
    one = source.agg(*[F.coalesce(e, F.lit(0)).cast("bigint").alias(f"c{i}")
                       for i, (_, _, e) in enumerate(checks)])
    rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.lit(k).alias("check"), F.col(f"c{i}").alias("failures"))
        for i, (c, k, _) in enumerate(checks)
    ])))
    for extra in unique[1:]:
        rows = rows.unionByName(count_unique_failures(df, extra).select(
            F.lit(model).alias("model"), F.lit(extra).alias("column_name"),
            F.lit("unique").alias("check"), F.col("failures").cast("bigint").alias("failures"),
        ))
    return rows


def quality_report(models: Mapping[str, DataFrame], checks: Mapping[str, dict]) -> DataFrame:
    """One row per declared check: model, column_name, check, failures, passed."""
    frames = []
    for model, spec in checks.items():
        df = models[model]
        unique = spec.get("unique", [])
        not_null = unique + [c for c in spec.get("not_null", []) if c not in unique]
        frames.append(_model_counts(model, df, unique, not_null))
        for column, parent, field in spec.get("relationships", []):
            failures = count_relationship_failures(df, column, models[parent], field)
            frames.append(failures.select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                F.lit("relationships").alias("check"),
                F.col("failures").cast("bigint").alias("failures"),
            ))
    report = reduce(DataFrame.unionByName, frames)
    return report.withColumn("passed", F.col("failures") == 0)


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityCheckFailed` if any check in a (small, one row per check) report failed."""
    failed = [
        (r["model"], r["column_name"], r["check"], r["failures"])
        for r in report.where(~F.col("passed")).collect()
    ]
    if failed:
        raise QualityCheckFailed(failed)
