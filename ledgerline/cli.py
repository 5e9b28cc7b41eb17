"""Run one job over a store and write its result (``python -m ledgerline.cli JOB STORE --output PATH``).

Jobs are the public functions of the ``ledgerline.plans`` modules that take
``(spark, store_dir)``; the result is written as Parquet (or CSV with
``--csv``) so nothing is collected to the Spark driver.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerline.session import build_session
from ledgerline.sources.csv import write_csv

PLAN_MODULES = ("dashboard", "ingest", "quality", "operations", "store_profile", "anomaly")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerline.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", help="job name, for example kpis_snapshot or ingest_run")
    parser.add_argument("store", help="store folder holding the tables")
    parser.add_argument("--output", required=True, help="where to write the result")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    parser.add_argument("--cores", type=int, default=None, help="cluster task slots, for shuffle sizing")
    parser.add_argument("--into", help="store to load into (ingest_run); it may be STORE itself")
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerline-{args.job}", total_cores=args.cores)
    options = {"into": args.into} if args.into else {}
    result = find_job(args.job)(spark, args.store, **options)
    if args.csv:
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
