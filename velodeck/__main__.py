"""Run one query from the command line.

    python -m velodeck --list
    python -m velodeck QUERY FOLDER [--out PATH] [--show N]

FOLDER holds the stored tables as ``<name>.parquet``. With ``--out`` the result is written
as Parquet to PATH (overwritten); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from velodeck import runs
from velodeck.session import build_session


def query_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(runs, inspect.isfunction) if f.__module__ == runs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velodeck", description="Run a bike-share station query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names() or not args.folder:
        parser.error("give a query name (see --list) and a data folder")
    spark = build_session(f"velodeck {args.query}")
    df = getattr(runs, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
