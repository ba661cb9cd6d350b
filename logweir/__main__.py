"""Command line: run configured applications or print a report.

    python -m logweir jobs TABLES [--app NAME]      run applications from the settings table
    python -m logweir jobs TABLES [--app NAME] --live
                                                    keep them running on their trigger intervals
    python -m logweir report TABLES NAME [--rows N]  show a report, e.g. consumer_lag

Submit it with ``spark-submit`` on a cluster; the session then comes from the
submit settings. Run directly with ``python -m``, it uses a local session.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.plans import counting, decoding, jobs, landing, log_health, monitoring, positions, retention, streams, traffic
from logweir.session import local_session, new_run_dir
from logweir.sources import tables
from logweir.streaming.jobs import start_job
from logweir.streaming.source import KafkaSource

REPORT_MODULES = (positions, log_health, counting, decoding, monitoring, streams, traffic, landing, retention)


def _session() -> SparkSession:
    # spark-submit hands the Python process a gateway to its configured JVM.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.appName("logweir").getOrCreate()
    return local_session()


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def start_live(spark: SparkSession, folder: str, app: str | None = None, brokers: str | None = None,
               state: str | None = None, options: dict[str, str] | None = None,
               processor: str | None = None, positions: str | None = None) -> list[StreamingQuery]:
    """Starts one application, or all valid ones side by side, and returns their queries."""
    chosen = [jobs.job_settings(spark, folder, app)] if app else filter(jobs.runnable, jobs.configured_jobs(spark, folder))
    source = KafkaSource(brokers, options or {}) if brokers else tables.table_path(folder, "log_records")
    return [
        start_job(spark, job, source, tables.offset_commits(spark, folder, positions),
                  os.path.join(state, job.app_name) if state else new_run_dir(spark, job.app_name),
                  processor=processor, partitions=tables.topic_partitions(spark, folder))[1]
        for job in chosen
    ]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logweir")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("jobs", help="run configured applications")
    run.add_argument("tables", help="folder holding the tables")
    run.add_argument("--app", help="run only this application")
    run.add_argument("--live", action="store_true", help="keep the applications running on their trigger intervals")
    run.add_argument("--brokers", help="with --live, read from these Kafka brokers instead of the archive")
    run.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                     help="with --brokers, an option of Spark's Kafka reader, e.g. kafka.security.protocol=SSL")
    run.add_argument("--processor", help="with --app, the dotted name of a processor or row handler to run instead")
    run.add_argument("--state", help="folder that keeps each application's state, to resume from")
    run.add_argument("--positions", help="folder of stored positions to start from, such as a rewind or an earlier run wrote; "
                     "runs that end store there how far they got")
    rep = sub.add_parser("report", help="show a report")
    rep.add_argument("tables")
    rep.add_argument("name")
    rep.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "jobs" and args.processor and not args.app:
        parser.error("--processor needs --app")

    spark = _session()
    if args.command == "jobs":
        if args.live:
            start_live(spark, args.tables, args.app, args.brokers, args.state,
                       dict(o.split("=", 1) for o in args.option), args.processor, args.positions)
            spark.streams.awaitAnyTermination()
        elif args.app:
            job = jobs.job_settings(spark, args.tables, args.app)
            run_ = jobs.run_app(spark, args.tables, job, args.state and os.path.join(args.state, job.app_name),
                                args.positions, processor=args.processor)
            run_.output(spark).show(truncate=False)
        else:
            jobs.run_configured_jobs(spark, args.tables, args.positions).show(truncate=False)
    else:
        _report(args.name)(spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
