"""Command line of the daily jobs, for ``spark-submit`` or ``python -m chatlens.cli``."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import json

from pyspark.sql import SparkSession

from chatlens.functions.timefn import DEFAULT_TTL_SECONDS
from chatlens.plans.archive import archive_cold
from chatlens.plans.compact import compact_table
from chatlens.plans.erase import erase_user_messages
from chatlens.plans.migrate import migrate
from chatlens.plans.nightly import nightly_maintenance
from chatlens.plans.restore import restore_archived_messages
from chatlens.session import configure
from chatlens.sources.replacement import archive_table, bucketed_table
from chatlens.sources.schemas import CHAT_MESSAGES
from chatlens.sources.tables import scan_table


def parser() -> argparse.ArgumentParser:
    """Options of every command; times are ISO text, in UTC unless they say otherwise."""
    top = argparse.ArgumentParser(prog="chatlens", description="Jobs over chat-message tables")
    commands = top.add_subparsers(dest="command", required=True)

    def command(name: str, text: str, *paths: str) -> argparse.ArgumentParser:
        own = commands.add_parser(name, help=text, description=text)
        for path in paths:
            own.add_argument(f"--{path}", required=True, help=f"path of the {path}")
        own.add_argument("--as-of", default=dt.datetime.now(dt.timezone.utc).isoformat(), help="time the job counts from; default: now")
        return own

    def ages(own: argparse.ArgumentParser) -> None:
        own.add_argument("--months-old", type=int, default=6, help="archive rows older than this many months")
        own.add_argument("--ttl-seconds", type=int, default=DEFAULT_TTL_SECONDS, help="lifetime of target rows; 0: for ever")

    move = command("migrate", "Copy the raw export into the target table", "source", "target")
    night = command("nightly", "Migrate the export, archive cold rows, then drop expired ones", "source", "target", "archive", "work")
    for own in (move, night):
        own.add_argument("--mode", choices=("default", "optimized"), default="optimized", help="file layout of the target")
        own.add_argument("--quarantine", help="folder for export rows that the target cannot accept; default: beside the target")
    move.add_argument("--on-conflict", choices=("upsert", "insert_if_absent"), default="upsert")
    ages(night)
    cold = command("archive", "Archive live rows that have grown cold", "target", "archive")
    cold.add_argument("--write", choices=("merge", "overwrite"), default="merge", help="add to the archive, or replace it")
    ages(cold)
    back = command("restore", "Bring archived months back into the target", "archive", "target")
    back.add_argument("--buckets", nargs="+", required=True, metavar="YYYY-MM")
    back.add_argument("--ttl-seconds", type=int, default=DEFAULT_TTL_SECONDS)
    gone = command("erase", "Erase every message of given users", "source", "target", "archive", "work")
    gone.add_argument("--users", nargs="+", required=True)
    command("compact", "Rewrite the target in reading order and publish it as a view", "target", "location").add_argument("--view", required=True)
    return top


def run(spark: SparkSession, arguments: list[str] | None = None) -> dict:
    """Run one command and return its report."""
    args = parser().parse_args(arguments)
    export = lambda: scan_table(spark, args.source, schema=CHAT_MESSAGES)
    if args.command == "migrate":
        report = migrate(spark, export(), args.target, as_of=args.as_of, mode=args.mode, on_conflict=args.on_conflict,
                         quarantine_path=args.quarantine)
    elif args.command == "nightly":
        report = nightly_maintenance(spark, export(), args.target, args.archive, args.work, as_of=args.as_of, mode=args.mode,
                                     months_old=args.months_old, ttl_seconds=args.ttl_seconds, quarantine_path=args.quarantine)
    elif args.command == "archive":
        report = archive_cold(spark, bucketed_table(spark, args.target).read(), args.archive, as_of=args.as_of, mode=args.write,
                              months_old=args.months_old, ttl_seconds=args.ttl_seconds)
    elif args.command == "restore":
        report = restore_archived_messages(spark, archive_table(spark, args.archive).read(), args.target, args.buckets, as_of=args.as_of,
                                           ttl_seconds=args.ttl_seconds)
    elif args.command == "erase":
        report = erase_user_messages(spark, args.users, args.source, args.target, args.archive, args.work)
    else:
        report = {"folder": compact_table(spark, bucketed_table(spark, args.target).read(), args.view, args.location)}
    return report if isinstance(report, dict) else dataclasses.asdict(report)


def main() -> None:
    print(json.dumps(run(configure(SparkSession.builder.appName("chatlens").getOrCreate()))))


if __name__ == "__main__":
    main()
