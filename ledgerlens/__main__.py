"""Command line: ``python -m ledgerlens list | run NAME DATA_DIR [--show N] [--out DIR]``."""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from ledgerlens.catalog import REPORTS
    if args.command == "list":
        for name in sorted(REPORTS):
            print(name)
        return 0
    if args.name not in REPORTS:
        print(f"unknown report {args.name!r}", file=sys.stderr)
        return 2
    from ledgerlens.session import build_session
    spark = build_session(master=args.master)
    result = REPORTS[args.name].job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
