"""Command line: run the nightly analysis, the live ingest, or a report range over a folder of tables.

    python -m hustings nightly --tables DIR --store DIR --day 2019-05-18 [--new-only]
    python -m hustings ingest --tables DIR --store DIR [--every "1 minute"]
    python -m hustings backfill --tables DIR --store DIR
    python -m hustings reports --tables DIR --store DIR --first 2019-04-14 --last 2019-05-25

``--tables`` holds the raw tables; ``--store`` is the shared folder the jobs
write their tables to (it also holds stream checkpoints). Without ``--every``
the ingest consumes what is available and stops; with it, it runs until
stopped, one micro-batch per interval. With ``--new-only`` the nightly run
takes in only what the last such run had not seen. ``backfill`` adds archived
mentions and replies to the mention table. With ``--roster-csv FILE`` every
command takes the candidate list from that file instead of the tables, and
keeps the rows it could not use in the store.
"""

from __future__ import annotations

import argparse
import datetime as dt

from hustings.plans import jobs
from hustings.plans.increments import nightly_update
from hustings.plans.inputs import REPORT_FIRST_DAY, Inputs
from hustings.session import build_session
from hustings.sources.roster_csv import import_roster, read_roster_csv
from hustings.streaming import ingest


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hustings", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("nightly", "ingest", "backfill", "reports"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", required=True, help="folder of the raw Parquet tables")
        cmd.add_argument("--store", required=True, help="shared folder for the stored tables")
        cmd.add_argument("--roster-csv", default=None, help="candidate list as a CSV file with a header line")
        cmd.add_argument("--master", default=None, help="Spark master (default: from the environment)")
        if name == "nightly":
            cmd.add_argument("--day", type=_day, required=True, help="report day to run")
            cmd.add_argument("--first", type=_day, default=REPORT_FIRST_DAY, help="first cumulative day")
            cmd.add_argument("--new-only", action="store_true", help="read only rows that are new since the last run")
        if name == "ingest":
            cmd.add_argument("--every", default=None, help="processing-time trigger, e.g. '1 minute'")
        if name == "reports":
            cmd.add_argument("--first", type=_day, required=True)
            cmd.add_argument("--last", type=_day, required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{args.store.rstrip('/')}/_checkpoints/rdd")
    supplied = {}
    if args.roster_csv:
        import_roster(spark, args.roster_csv, args.store)
        supplied["roster"] = read_roster_csv(spark, args.roster_csv)
    inp = Inputs(spark, args.tables, supplied)
    store = jobs.Store(args.store)
    if args.command == "nightly":
        ingest.run_mention_ingest(spark, inp, store)
        nightly = nightly_update if args.new_only else jobs.nightly_analysis
        nightly(inp, store, args.day, args.first).show(truncate=False)
    elif args.command == "ingest":
        lines = ingest.read_table_stream(spark, inp.table_path("stream_messages"))
        trigger = {"processingTime": args.every} if args.every else None
        query = ingest.start_mention_ingest(lines, inp.roster, inp.scorer, store.path("live_mentions"),
                                            store.path("quarantine"), store.path("_checkpoints/live_mentions"),
                                            trigger)
        query.awaitTermination()
    elif args.command == "backfill":
        jobs.rest_mention_backfill(inp, store)
    else:
        jobs.profile_refresh(inp, store, args.last)
        jobs.timeline_refresh(inp, store)
        jobs.rest_mention_backfill(inp, store)
        jobs.geo_enrich(inp, store)
        jobs.write_cumulative_report(inp, store, args.first, args.last)
        jobs.write_daily_report(inp, store, args.first, args.last)


if __name__ == "__main__":
    main()
