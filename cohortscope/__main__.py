"""Command line for the stored-log jobs (run with spark-submit or python -m).

    python -m cohortscope daily   [yyyyMMdd]        --sources DIR --store DIR
    python -m cohortscope backfill FROM UNTIL       --sources DIR --store DIR
    python -m cohortscope replace  FROM UNTIL       --sources DIR --store DIR
    python -m cohortscope weekly   FROM UNTIL       --store DIR

``--sources`` holds the five source tables as ``{table}.parquet``; ``--store``
holds the stored log and reject tables.  The daily run date defaults to
yesterday.  Cluster settings (master, memory, ``spark.checkpoint.dir``) come
from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from cohortscope.plans import jobs
from cohortscope.plans.store import LogStore
from cohortscope.sources import read_sources


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortscope", description="Class measurement log jobs")
    parser.add_argument("job", choices=["daily", "backfill", "replace", "catch-up", "nightly", "weekly"])
    parser.add_argument("dates", nargs="*", help="run date (daily) or from and until dates")
    parser.add_argument("--sources")
    parser.add_argument("--store", required=True)
    args = parser.parse_args(argv)

    if args.job != "weekly" and not args.sources:
        parser.error(f"{args.job} needs --sources")
    spark = SparkSession.builder.appName(f"cohortscope-{args.job}").getOrCreate()
    store = LogStore(spark, args.store)
    if args.job == "weekly":
        if len(args.dates) != 2:
            parser.error("weekly takes a from and an until date")
        rows = jobs.write_weekly_results(store, args.dates[0], args.dates[1])
        print(json.dumps({"job": args.job, "rows": rows.count()}))
        return 0
    sources = read_sources(spark, args.sources)
    if args.job == "daily":
        if len(args.dates) > 1:
            parser.error("daily takes at most one run date")
        rows = jobs.daily_class_log(sources, store, args.dates[0] if args.dates else None)
    else:
        if len(args.dates) != 2:
            parser.error(f"{args.job} takes a from and an until date")
        run = {
            "backfill": jobs.backfill_class_log,
            "replace": jobs.class_log_replace,
            "nightly": jobs.nightly_run,
            "catch-up": lambda sources, store, *dates: jobs.class_log_catch_up(sources, store, None, *dates),
        }[args.job]
        rows = run(sources, store, args.dates[0], args.dates[1])
    print(json.dumps({"job": args.job, "rows": rows.count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
