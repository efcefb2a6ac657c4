"""Command line: run the layer loads or any job over a folder of source extracts.

    python -m strata refresh  --source DIR --warehouse DIR [--format csv|parquet]
    python -m strata run JOB  --source DIR [--out PATH] [--show N]
    python -m strata profile TABLE [--column NAME]
    python -m strata list

``refresh`` runs bronze, silver and gold and prints one status line per table; it exits
with status 1 when any table failed or was skipped. ``run`` evaluates one job (a silver
cleaner, a gold table, a report or an audit) and either writes it as Parquet to ``--out`` or
prints its first rows. ``profile`` describes any stored table, given by name or folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from strata.plans import (baskets, catalog, current_months, discovery, forecast, gold, history,
                          identity, increments, load_drift, loads, quality,
                          reconciliation, refresh, reports, segments, silver, sketches)
from strata.session import build_session
from strata.streaming import jobs as streams

JOB_MODULES = [silver, gold, reports, quality, history, sketches, baskets, identity, segments, forecast,
               increments, loads, reconciliation, refresh, catalog, current_months, discovery, load_drift, streams]


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, root) as its first arguments."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if name.startswith("_") or code is None or getattr(fn, "__module__", "") != module.__name__:
                continue
            if code.co_varnames[:2] == ("spark", "root"):
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run bronze, silver and gold")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--format", default="parquet", help="format of the source extracts")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, default=silver.DEFAULT_AS_OF,
                         help="run date (yyyy-mm-dd) that ages and future dates are judged at")
    refresh.add_argument("--stamp", action="store_true", help="end every table with dwh_load_date, the run date")
    refresh.add_argument("--require-unique-keys", action="store_true",
                         help="refuse gold if a natural key would multiply rows")
    run = sub.add_parser("run", help="evaluate one job")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    profile = sub.add_parser("profile", help="describe the columns of a stored table")
    profile.add_argument("table", help="a name such as gold.dim_customer, or a Parquet folder")
    profile.add_argument("--column", help="also count this column's repeated values")
    sub.add_parser("list", help="list the jobs that 'run' accepts")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    spark = build_session()
    if args.command == "refresh":
        rows = loads.run_full_refresh(spark, args.source, args.warehouse, args.as_of, fmt=args.format,
                                      load_date=args.as_of if args.stamp else None,
                                      require_unique_keys=args.require_unique_keys)
        for layer, table, status, n, err in rows:
            print(f"{layer:7s} {table:28s} {status:8s} {'' if n is None else n:>12} {err or ''}")
        return 0 if all(r[2] == "ok" for r in rows) else 1

    if args.command == "profile":
        catalog.profile_table(spark, args.table, args.column).show(1000, truncate=False)
        return 0

    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m strata list'", file=sys.stderr)
        return 2
    df = jobs[args.job](spark, args.source)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
