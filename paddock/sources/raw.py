"""Readers that hand the models one raw table at a time, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paddock.schemas import RAW_SCHEMAS

RawReader = Callable[[str], DataFrame]


def folder_reader(spark: SparkSession, root: str, fmt: str = "parquet") -> RawReader:
    """Read ``<root>/<name>.<fmt>`` with the declared raw schema (never inferred)."""
    base = root.rstrip("/")

    def read(name: str) -> DataFrame:
        return spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(f"{base}/{name}.{fmt}")

    return read


def catalog_reader(spark: SparkSession, database: str) -> RawReader:
    """Read raw tables published by name in a catalog database."""

    def read(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    return read
