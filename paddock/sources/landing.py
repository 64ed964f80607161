"""Landing files: the completeness audit and typed CSV loads into raw tables.

Landing files are CSV with one header row, one file per raw table named ``<table>.csv`` anywhere
under a landing root. They are read with the declared raw schema, binding columns by position:
the missing-value marker stays text, empty fields (quoted or not) become NULL, quoted commas,
doubled quotes and line breaks are accepted, and a value that does not fit its column type or a
short row fails the load of that table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.schemas import RAW_SCHEMAS, RAW_TABLES
from paddock.sources.catalog import ensure_database, replace_table
from paddock.sources.split_csv import csv_records, file_lines, steady_session


class LandingIncomplete(RuntimeError):
    """Expected landing files are missing or empty; nothing was loaded."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"missing or empty landing files: {', '.join(missing)}")


class UnknownTables(ValueError):
    """Table names that are not raw tables were requested; nothing was loaded."""


def expected_files(tables: Iterable[str] = RAW_TABLES) -> list[str]:
    """Landing file names for raw tables: the table name plus ``.csv``."""
    return [f"{t}.csv" for t in tables]


def landing_manifest_audit(
    spark: SparkSession, root: str, expected: Sequence[str] | None = None,
    in_parts: Sequence[str] = (),
) -> DataFrame:
    """Expected file names with no non-empty file of exactly that base name under ``root``.

    Only file metadata is read (the listing runs as a ``binaryFile`` scan of path and length, whose
    content column is never read). Names match case-sensitively; extra files are ignored and a name
    present several times counts as present. A table named in ``in_parts`` is present if a folder
    of its name holds a non-empty CSV file. No rows means the landing area is complete.
    """
    names = list(expected) if expected is not None else expected_files()
    wanted = spark.createDataFrame([(n,) for n in names],
                                   StructType([StructField("file_name", StringType(), False)]))
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length")
        )
        file = F.substring_index("path", "/", -1)
        folder = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
        part = folder.isin(list(in_parts)) & file.endswith(".csv")
        present = listing.where(F.col("length") > 0).select(
            F.when(part, F.concat(folder, F.lit(".csv"))).otherwise(file).alias("file_name")
        ).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return wanted
    return wanted.join(present, "file_name", "left_anti")


# Where a table's landing files sit under the landing root: one ``<table>.csv`` anywhere below it.
SINGLE_FILE = "{table}.csv"
# Large tables can arrive as many part files in a folder named after the table.
PART_FILES = "{table}/*.csv"


# Every field of a record is read as it is written.
_AS_WRITTEN = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _place(root: str, table: str, layout: str) -> tuple[str, str]:
    """The folder and the file-name pattern of a table's landing files."""
    folder, _, pattern = layout.format(table=table).rpartition("/")
    return (f"{root.rstrip('/')}/{folder}" if folder else root), pattern


def _records(spark: SparkSession, root: str, table: str, layout: str) -> DataFrame:
    """The records of a table's landing files as text, without the header rows."""
    return csv_records(file_lines(spark, *_place(root, table, layout))).where("not is_first").select("record")


# Bytes from which a file is too much for one task.
LARGE_FILE = 256 << 20


def _has_large_file(spark: SparkSession, folder: str, pattern: str) -> bool:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        .load(folder).select("length")
    )
    return not files.where(F.col("length") >= LARGE_FILE).isEmpty()


def _files(spark: SparkSession, pattern: str, schema: StructType, multiline: bool = True) -> DataFrameReader:
    """A reader of the landing files whose names match ``pattern``."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .options(**_AS_WRITTEN)
        .option("multiLine", str(multiline).lower())
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )


def read_landing_csv(
    spark: SparkSession, root: str, table: str, multiline: bool = True,
    layout: str = SINGLE_FILE, in_blocks: bool | None = None,
) -> DataFrame:
    """Typed scan of a table's landing files under ``root`` with the declared raw schema.

    ``layout`` names the files relative to the root: the last part is a file-name pattern,
    matched in every folder below (``{table}.csv`` by default, or ``{table}/*.csv`` for a folder
    of parts). ``multiline`` accepts line breaks inside quoted fields; it makes each file one
    split. With ``in_blocks`` many tasks read such a file; they go over it twice. Unless told, they do
    so for tables with a file of ``LARGE_FILE`` bytes or more.
    """
    if in_blocks is None:
        in_blocks = multiline and _has_large_file(spark, *_place(root, table, layout))
    if in_blocks:
        row = F.from_csv("record", RAW_SCHEMAS[table].toDDL(), {"mode": "FAILFAST", **_AS_WRITTEN})
        return _records(steady_session(spark), root, table, layout).select(row.alias("row")).select("row.*")
    path, pattern = _place(root, table, layout)
    return _files(spark, pattern, RAW_SCHEMAS[table], multiline).option("mode", "FAILFAST").csv(path)


def _malformed(spark: SparkSession, root: str, table: str, layout: str) -> DataFrame:
    """The records that the strict load would stop at: their columns as far as they fit, and ``record``, their text."""
    schema = StructType([*RAW_SCHEMAS[table], StructField("record", StringType())])
    # Without pruning, records are also checked for the number of their fields.
    options = {"columnNameOfCorruptRecord": "record", "columnPruning": "false"}
    path, pattern = _place(root, table, layout)
    if _has_large_file(spark, path, pattern):
        row = F.from_csv("record", schema.toDDL(), {**options, **_AS_WRITTEN})
        rows = _records(steady_session(spark), root, table, layout).select(row.alias("row")).select("row.*")
    else:
        rows = _files(spark, pattern, schema).options(**options).csv(path)
    return rows.where("record is not null")


def landing_rejects(
    spark: SparkSession, root: str, tables: Sequence[str] = RAW_TABLES, in_parts: Sequence[str] = ()
) -> DataFrame:
    """Every field of the landing files that the strict load would stop at; nothing is loaded.

    One row per field whose text is neither empty nor a number of its column's type, with the text
    as ``raw_value`` and the record's first field as ``first_field``. A record that is too short
    gives a row for its first missing column, without a value; one that is too long gives a row
    without a column. Repeated records are listed each time.
    """
    _check_names(tables)
    found = []
    for table in tables:
        schema = RAW_SCHEMAS[table]
        names = schema.fieldNames()
        texts = ", ".join(f"`{n}` STRING" for n in names)
        rows = _malformed(spark, root, table, PART_FILES if table in in_parts else SINGLE_FILE).select(
            F.from_csv("record", texts, _AS_WRITTEN).alias("text"),
            F.struct(*names).alias("typed"),
            # Commas outside quotes separate fields.
            F.size(F.split(F.regexp_replace("record", '"[^"]*"', ""), ",")).alias("fields"),
        )

        def reject(column: Column, value: Column) -> Column:
            return F.struct(column.alias("column_name"), value.alias("raw_value"))

        nothing = F.lit(None).cast("string")
        missing = F.try_element_at(F.array(*[F.lit(n) for n in names]), F.col("fields") + 1)
        rejects = [
            F.when(F.col(f"typed.{f.name}").isNull() & F.col(f"text.{f.name}").isNotNull(),
                   reject(F.lit(f.name), F.col(f"text.{f.name}")))
            for f in schema if not isinstance(f.dataType, StringType)
        ]
        rejects.append(F.when(F.col("fields") != len(names), reject(missing, nothing)))
        found.append(
            rows.select(F.col(f"text.{names[0]}").alias("first_field"), F.explode(F.array_compact(F.array(*rejects))))
            .select(F.lit(f"{table}.csv").alias("file_name"), "col.column_name", "first_field", "col.raw_value")
        )
    return reduce(DataFrame.unionByName, found)


def load_raw_table(
    spark: SparkSession, root: str, table: str, database: str, multiline: bool = True,
    layout: str = SINGLE_FILE, in_blocks: bool | None = None,
) -> str:
    """Load one table's landing files into its raw table, replacing the old rows only on success.

    A single-file table whose file lies in several folders fails: loading all copies would repeat
    its rows.
    """
    scan = read_landing_csv(spark, root, table, multiline, layout, in_blocks)
    if layout == SINGLE_FILE and len(files := scan.inputFiles()) > 1:
        raise ValueError(f"{table}.csv is there more than once: {', '.join(sorted(files))}")
    return replace_table(spark, scan, database, table)


def _check_names(tables: Sequence[str]) -> None:
    unknown = [t for t in tables if t not in RAW_SCHEMAS]
    if unknown:
        raise UnknownTables(f"not raw tables: {', '.join(unknown)}")


def raw_row_counts(spark: SparkSession, database: str,
                   reloaded: Sequence[str] | None = None) -> DataFrame:
    """Row count per raw table, optionally flagging the tables that were just reloaded."""
    frames = []
    for table in RAW_TABLES:
        counts = spark.table(f"{database}.{table}").agg(F.count(F.lit(1)).alias("row_count"))
        cols = [F.lit(table).alias("table_name"), "row_count"]
        if reloaded is not None:
            cols.append(F.lit(table in reloaded).alias("reloaded"))
        frames.append(counts.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_raw_layer(
    spark: SparkSession,
    root: str,
    database: str,
    tables: Sequence[str] = RAW_TABLES,
    parallelism: int = 4,
    multiline: bool = True,
    layout: str = SINGLE_FILE,
    in_parts: Sequence[str] = (),
    in_blocks: Sequence[str] = (),
) -> dict[str, str]:
    """Load the given landing files into raw tables, several tables at once.

    Tables named in ``in_parts`` arrive as folders of part files, which load in parallel. Those
    named in ``in_blocks``, and those with a large file, are read by many tasks per file.

    Each table is replaced on its own: a table whose file fails keeps its previous rows. Loads run
    as concurrent Spark jobs from a small thread pool; the first failure is raised after all loads
    have finished. Returns the new version of every table.
    """
    _check_names(tables)
    ensure_database(spark, database)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {t: pool.submit(load_raw_table, spark, root, t, database, multiline,
                                  PART_FILES if t in in_parts else layout, t in in_blocks or None)
                   for t in tables}
    errors = {t: f.exception() for t, f in futures.items() if f.exception() is not None}
    if errors:
        table, error = next(iter(errors.items()))
        raise RuntimeError(f"raw load failed for {sorted(errors)}") from error
    return {t: f.result() for t, f in futures.items()}


def reload_selected_tables(
    spark: SparkSession, root: str, database: str, tables: Sequence[str], parallelism: int = 4,
    in_parts: Sequence[str] = (),
) -> DataFrame:
    """Reload only the chosen raw tables from new files; other tables keep their rows.

    Tables named in ``in_parts`` arrive as folders of part files, which load in parallel.
    Unknown names fail the job before any table changes. Returns every raw table's row count and
    whether it was reloaded.
    """
    _check_names(tables)
    load_raw_layer(spark, root, database, tables, parallelism, in_parts=in_parts)
    return raw_row_counts(spark, database, reloaded=list(tables))
