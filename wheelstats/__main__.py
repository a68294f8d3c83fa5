"""Command line of the scheduled jobs.

    spark-submit --py-files wheelstats.zip -m wheelstats <command> [options]

Commands:

* ``load``     count a week range of events into the weekly counts table
* ``catalog``  rebuild the catalogue table
* ``metrics``  bring weekly metrics up to date with the stored counts table
* ``refresh``  the weekly run: load last week, rebuild catalogue and metrics, test
* ``sync``     sync the serving catalogue and/or metrics snapshots
* ``publish``  export a date range of weekly metrics and rewrite the manifest
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wheelstats")
    sub = p.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="load a week range into the counts table")
    load.add_argument("--data", required=True, help="folder holding the raw tables")
    load.add_argument("--counts", required=True, help="weekly counts table")
    load.add_argument("--start-date")
    load.add_argument("--end-date")
    load.add_argument("--as-of")
    load.add_argument("--package", action="append", help="allow-listed project (repeatable)")

    cat = sub.add_parser("catalog", help="rebuild the catalogue table")
    cat.add_argument("--data", required=True)
    cat.add_argument("--catalog", required=True)

    met = sub.add_parser("metrics", help="bring weekly metrics up to date with stored counts")
    met.add_argument("--data", required=True)
    met.add_argument("--counts", required=True)
    met.add_argument("--metrics", required=True)

    ref = sub.add_parser("refresh", help="scheduled weekly run")
    ref.add_argument("--data", required=True)
    ref.add_argument("--counts", required=True)
    ref.add_argument("--catalog")
    ref.add_argument("--metrics")
    ref.add_argument("--as-of")

    syn = sub.add_parser("sync", help="sync serving snapshots")
    syn.add_argument("--data", required=True)
    syn.add_argument("--what", choices=["packages", "downloads", "both"], default="both")
    syn.add_argument("--start-date", required=True)
    syn.add_argument("--end-date", required=True)
    syn.add_argument("--as-of")
    syn.add_argument("--catalog", help="stored catalogue table (built anew without it)")
    syn.add_argument("--metrics", help="stored weekly metrics table (computed anew without it)")
    syn.add_argument("--catalog-root", required=True, help="serving catalogue snapshot store")
    syn.add_argument("--metrics-root", required=True, help="serving metrics snapshot store")

    pub = sub.add_parser("publish", help="public export and manifest")
    pub.add_argument("--data", required=True)
    pub.add_argument("--root", required=True)
    pub.add_argument("--start-date", required=True)
    pub.add_argument("--end-date", required=True)
    pub.add_argument("--as-of")
    pub.add_argument("--metrics", help="stored weekly metrics table (computed anew without it)")
    pub.add_argument("--public-base", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one scheduled job."""
    from wheelstats.functions.dates import parse_instant
    from wheelstats.plans import base, build, metrics_table, publish, sync

    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"wheelstats-{args.command}").getOrCreate()
    as_of = parse_instant(getattr(args, "as_of", None))
    if args.command == "load":
        build.load_counts(base.events(spark, args.data), args.counts, args.start_date,
                          args.end_date, as_of, args.package)
    elif args.command == "catalog":
        build.package_catalog_build(spark, args.data, args.catalog)
    elif args.command == "metrics":
        metrics_table.refresh_metrics(spark, args.counts, base.catalog(spark, args.data), args.metrics)
    elif args.command == "refresh":
        build.weekly_refresh(spark, args.data, args.counts, as_of, args.catalog, args.metrics)
    elif args.command == "sync":
        sync.sync(spark, args.data, args.what, start_date=args.start_date,
                  end_date=args.end_date, as_of=as_of, catalog_root=args.catalog_root,
                  metrics_root=args.metrics_root, catalog_table=args.catalog,
                  metrics_table=args.metrics)
    elif args.command == "publish":
        publish.publish(spark, args.data, args.root, args.start_date, args.end_date, as_of,
                        args.public_base, args.metrics)
    return 0


if __name__ == "__main__":
    sys.exit(main())
