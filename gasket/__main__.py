"""Run a scheduled job from the command line (``python -m gasket <job> ...``).

Examples::

    python -m gasket operational-load --store /data/store --out /data/next
    python -m gasket warehouse-build --store /data/store --loaded /data/next --out /data/warehouse --as-of 2026-01-15
    python -m gasket complaint-load --store /data/store --out /data/complaints
    python -m gasket complaint-stream --landing /data/landing --out /data/complaints
    python -m gasket gold-export --store /data/store --out /data/exports --as-of 2026-01-15
    python -m gasket work-export --store /data/store --out /data/exports --as-of 2026-01-15

Without ``--as-of`` the run date is today in Manila.  Each job prints a
small summary table.
"""

from __future__ import annotations

import argparse

from gasket.functions.dates import as_date
from gasket.plans import jobs
from gasket.session import build_session
from gasket.store import LANDING_FILES, Store

JOBS = ["operational-load", "warehouse-build", "complaint-load", "complaint-stream", "gold-export", "work-export"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gasket", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--store", help="store folder with one Parquet dataset per table")
    parser.add_argument("--loaded", help="output folder of operational-load, for its newer tables")
    parser.add_argument("--landing", help="landing folder (complaint-stream)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--as-of", default=None, help="run date, yyyy-MM-dd")
    parser.add_argument("--checkpoint", default=None, help="stream checkpoint folder (complaint-stream)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(app=f"gasket-{args.job}", master=args.master)
    day = as_date(args.as_of)
    store = Store(spark, args.store, args.loaded) if args.store else None
    if args.job == "operational-load":
        result = jobs.load_operational(spark, store, store.table(LANDING_FILES), args.out)
    elif args.job == "warehouse-build":
        result = jobs.build_warehouse(spark, store, args.out, day)
    elif args.job == "complaint-load":
        result = jobs.load_complaint_feeds(spark, store.table(LANDING_FILES), args.out).groupBy().count()
    elif args.job == "complaint-stream":
        from gasket.streaming.complaints import ingest_available
        ckpt = args.checkpoint or f"{args.out.rstrip('/')}/_stream_checkpoint"
        result = ingest_available(spark, args.landing, args.out, ckpt).groupBy().count()
    elif args.job == "gold-export":
        result = jobs.export_gold(spark, jobs.store_facts(store, day, month_only=True), args.out, day)
    else:
        result = jobs.export_work(spark, store, args.out, day)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
