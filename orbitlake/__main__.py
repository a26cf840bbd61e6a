"""Command line for the telemetry jobs: ``python -m orbitlake <job> ...``.

Submit it with ``spark-submit``; the session it creates pins UTC and turns
on adaptive execution. Paths may be any file system Spark can write to.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from orbitlake.session import build_session


def _named_queries() -> dict:
    from orbitlake.plans import inventory, queries, streams
    found = {}
    for module in (queries, streams, inventory):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orbitlake", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("rollup", help="daily statistics of the whole archive, upserted keyed (satid, day)")
    p.add_argument("--archive", required=True)
    p.add_argument("--daily-table", required=True)

    p = sub.add_parser("rollup-range", help="recompute and upsert the daily rows of some days")
    p.add_argument("--archive", required=True)
    p.add_argument("--daily-table", required=True)
    p.add_argument("--first-day", required=True, type=dt.date.fromisoformat)
    p.add_argument("--last-day", required=True, type=dt.date.fromisoformat)

    p = sub.add_parser("backfill", help="rebuild an archive from a topic snapshot with whole-track speeds")
    p.add_argument("--topic-folder", required=True, help="folder holding feed_messages.parquet")
    p.add_argument("--archive", required=True)

    p = sub.add_parser("compact", help="rewrite an archive into few files per hour folder")
    p.add_argument("--archive", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--rows-per-file", type=int, default=5_000_000)

    p = sub.add_parser("migrate", help="create the serving tables and add missing columns")
    p.add_argument("--positions-table", required=True)
    p.add_argument("--daily-table", required=True)

    p = sub.add_parser("ingest", help="run the ingest stream (30-second trigger unless --drain)")
    p.add_argument("--archive", required=True)
    p.add_argument("--positions-table", required=True)
    p.add_argument("--checkpoint", required=True)
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS")
    source.add_argument("--topic-files", metavar="FOLDER")
    p.add_argument("--topic", default="orbit-fixes")
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--drain", action="store_true", help="process what is available and stop")

    p = sub.add_parser("query", help="run a named query over a folder of tables")
    p.add_argument("name")
    p.add_argument("folder")
    p.add_argument("--output", help="write the result as Parquet here instead of showing it")

    args = parser.parse_args(argv)
    spark = build_session(f"orbitlake-{args.job}")

    from orbitlake.plans import jobs
    from orbitlake.sources import archive

    if args.job == "rollup":
        stats = jobs.daily_rollup_from_archive(spark, args.archive, args.daily_table)
        print(f"daily groups: {stats.count()}")
    elif args.job == "rollup-range":
        rows = archive.day_scan(spark, args.archive, args.first_day, args.last_day)
        stats = jobs.daily_rollup_job(spark, rows, args.daily_table)
        print(f"daily groups: {stats.count()}")
    elif args.job == "backfill":
        from orbitlake.sources import tables
        jobs.topic_backfill(spark, tables.read_topic_table(spark, args.topic_folder), args.archive)
    elif args.job == "compact":
        jobs.archive_compaction(spark, archive.scan(spark, args.archive), args.target,
                                args.rows_per_file)
    elif args.job == "migrate":
        added = jobs.ensure_serving_tables(spark, args.positions_table, args.daily_table)
        print(f"columns added: {added}")
    elif args.job == "ingest":
        from orbitlake.sources.topic import stream_kafka, stream_topic_files
        from orbitlake.streaming.ingest import IngestTargets, start_ingest
        jobs.ensure_serving_tables(spark, args.positions_table, f"{args.positions_table}_daily")
        records = (stream_kafka(spark, args.kafka, args.topic,
                                max_offsets_per_trigger=args.max_offsets_per_trigger)
                   if args.kafka else stream_topic_files(spark, args.topic_files))
        targets = IngestTargets(args.archive, args.positions_table, args.checkpoint)
        query = start_ingest(spark, records, targets,
                             {"availableNow": True} if args.drain else None)
        if not args.drain:
            query.awaitTermination()
    elif args.job == "query":
        found = _named_queries()
        if args.name not in found:
            print(f"unknown query {args.name}; known: {', '.join(sorted(found))}", file=sys.stderr)
            return 2
        result = found[args.name](spark, args.folder)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
