"""Run fleetlake jobs from the command line.

    python -m fleetlake --list
    python -m fleetlake run <job> <source-folder> <output-folder> [--format parquet]
    python -m fleetlake warehouse-report <csv-folder> <database> <warehouse-root> <output-folder>
    python -m fleetlake keyed-events <csv-folder> <table-path> [--driver 7 --old NAME --new NAME]
    python -m fleetlake archive-topic --archive PATH --checkpoint PATH
                                      (--servers HOSTS --topic NAME | --replay FOLDER) [--until-caught-up]
                                      [--starting-offsets earliest|latest] [--max-offsets-per-trigger N]

``run`` executes a job over a folder of source tables (``<table>.parquet``)
and writes its result.  The other three are the fleet's standing jobs:
load a folder of CSV exports into ORC tables and report hours and miles per
driver; load the base and extra event CSV batches into a keyed table and
rename a driver's route; archive the driver-event topic as JSON lines.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlake.plans import (driver_reports, event_reports, graph_jobs, keyed_jobs, model_jobs,
                             stream_jobs, warehouse_jobs)

MODULES = (driver_reports, event_reports, keyed_jobs, warehouse_jobs, graph_jobs, model_jobs, stream_jobs)


def jobs() -> dict:
    """Every public plan function that takes (spark, folder), needs nothing else,
    and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "folder"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                    and sig.return_annotation in ("DataFrame", "DataFrame | None")):
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m fleetlake", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true", help="list the jobs 'run' accepts")
    sub = parser.add_subparsers(dest="command")

    run = sub.add_parser("run", help="run a job over a folder of source tables")
    run.add_argument("job")
    run.add_argument("source")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")

    report = sub.add_parser("warehouse-report", help="CSV folder to ORC tables, then hours and miles per driver")
    report.add_argument("csv_folder")
    report.add_argument("database")
    report.add_argument("root")
    report.add_argument("output")

    keyed = sub.add_parser("keyed-events", help="event CSV batches into a keyed table, then a route rename")
    keyed.add_argument("csv_folder")
    keyed.add_argument("table")
    keyed.add_argument("--driver", type=int, default=keyed_jobs.DEFAULT_DRIVER)
    keyed.add_argument("--old", default=None)
    keyed.add_argument("--new", default=keyed_jobs.NEW_ROUTE)

    archive = sub.add_parser("archive-topic", help="archive the driver-event topic as JSON lines")
    archive.add_argument("--archive", required=True)
    archive.add_argument("--checkpoint", required=True)
    archive.add_argument("--servers")
    archive.add_argument("--topic", default="fleet-driver-events")
    archive.add_argument("--replay", help="folder of stored topic records instead of a broker")
    archive.add_argument("--starting-offsets", default="earliest",
                         help="where a new subscription starts: earliest or latest")
    archive.add_argument("--max-offsets-per-trigger", type=int, default=None,
                         help="cap on records per micro-batch when reading from Kafka")
    archive.add_argument("--until-caught-up", action="store_true",
                         help="stop once everything available is archived")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit status."""
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "--list":
        print("\n".join(sorted(jobs())))
        return 0
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command is None:
        parser.error("choose a command, or --list")
    from fleetlake.session import build_session
    spark = build_session()
    if args.command == "run":
        known = jobs()
        if args.job not in known:
            parser.error(f"unknown job {args.job!r}; use --list")
        known[args.job](spark, args.source).write.format(args.format).save(args.output)
    elif args.command == "warehouse-report":
        warehouse_jobs.warehouse_load_report(spark, args.csv_folder, args.database, args.root) \
            .write.parquet(args.output)
    elif args.command == "keyed-events":
        state = keyed_jobs.keyed_event_job(spark, args.csv_folder, args.table, args.driver, args.old, args.new)
        print(f"{state.count()} keys stored in {args.table}")
    elif args.command == "archive-topic":
        from fleetlake.sources.topic import read_topic, read_topic_files
        from fleetlake.streaming.sinks import finish
        if args.replay:
            records = read_topic_files(spark, args.replay, args.topic, starting=args.starting_offsets)
        elif args.servers:
            records = read_topic(spark, args.servers, args.topic, args.starting_offsets,
                                 max_offsets_per_trigger=args.max_offsets_per_trigger)
        else:
            parser.error("archive-topic needs --servers or --replay")
        query = stream_jobs.archive_topic(spark, records, args.archive, args.checkpoint,
                                          available_now=args.until_caught_up)
        if args.until_caught_up:
            finish(query)
        else:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
