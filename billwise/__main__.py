"""Command line: run one job over a folder of tables.

    python -m billwise list
    python -m billwise run JOB TABLES_ROOT [--out PATH] [--format parquet|csv] [--master local[8]]

Without ``--out`` the job's rows are counted (a full evaluation) and a few
are shown; with it the result is written to PATH.
"""

from __future__ import annotations

import argparse
import sys

from billwise.catalog import JOBS
from billwise.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="billwise")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_root")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.tables_root)
    if args.out:
        df.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        print(f"{df.count()} rows")
        df.show(10, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
