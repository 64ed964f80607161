"""Command line: run the full refresh, one job, or the lap-ingest stream on the current cluster.

    spark-submit --py-files paddock.zip paddock/__main__.py refresh \\
        --landing s3a://bucket/landing --raw raw --marts marts
    spark-submit --py-files paddock.zip paddock/__main__.py job dim_drivers \\
        --tables /data/raw --out /data/out/dim_drivers
    spark-submit --py-files paddock.zip paddock/__main__.py ingest-laps \\
        --landing /in/laps --table /data/laps --checkpoint /chk/laps --continuous

The session comes from the submitting environment (master, memory, checkpoint folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from paddock import jobs

    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == "paddock.jobs" and not name.startswith("_") and name != "model"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paddock")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="audit, load, stage, build marts and check")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--raw", default="raw")
    refresh.add_argument("--marts", default="marts")
    refresh.add_argument("--parallelism", type=int, default=4)
    refresh.add_argument("--partition-fact-by", nargs="*", default=[])
    refresh.add_argument("--in-parts", nargs="*", default=[],
                         help="tables that arrive as a folder of CSV files instead of one")
    refresh.add_argument("--report-out", help="also write the quality report here")

    job = sub.add_parser("job", help="run one named job over a folder of raw Parquet tables")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet")

    ingest = sub.add_parser("ingest-laps", help="stream lap files into the stored lap table")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--format", default="csv")
    ingest.add_argument("--continuous", action="store_true")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"paddock-{args.command}").getOrCreate()

    if args.command == "refresh":
        from paddock.plans.quality_report import QualityCheckFailed
        from paddock.plans.refresh import Namespaces, run_full_refresh

        failed = None
        try:
            report = run_full_refresh(
                spark, args.landing, Namespaces(args.raw, args.marts),
                parallelism=args.parallelism, partition_fact_by=tuple(args.partition_fact_by),
                in_parts=tuple(args.in_parts),
            )
        except QualityCheckFailed as error:
            failed, report = error, error.report
        if args.report_out:
            report.write.mode("overwrite").parquet(args.report_out)
        report.orderBy("model", "column_name", "check").show(100, truncate=False)
        if failed is not None:
            print(failed, file=sys.stderr)
            return 1
        return 0

    if args.command == "job":
        _jobs()[args.name](spark, args.tables).write.mode("overwrite").format(args.format).save(
            args.out
        )
        if args.name.startswith("quality_report"):
            from paddock.plans.quality_report import QualityCheckFailed, enforce

            try:
                enforce(spark.read.format(args.format).load(args.out))
            except QualityCheckFailed as error:
                print(error, file=sys.stderr)
                return 1
        return 0

    from paddock.streaming.laps import start_lap_ingest

    query = start_lap_ingest(spark, args.landing, args.table, args.checkpoint, fmt=args.format,
                             available_now=not args.continuous)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
