"""Run a driftkit job from the command line.

    python -m driftkit list
    python -m driftkit run JOB TABLES_DIR --out PATH [--master URL]

``run`` writes the whole result as parquet to ``--out`` (a new path).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from driftkit.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="driftkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", required=True, help="write the result as parquet to this new path")
    run.add_argument("--master", help="Spark master, e.g. local[*]; default: the cluster's")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m driftkit list'", file=sys.stderr)
        return 2

    from driftkit.session import build_session

    spark = build_session(args.master)
    result = catalog[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
