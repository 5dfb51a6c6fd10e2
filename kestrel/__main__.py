"""Command line: run one analysis over a folder of tables.

    python -m kestrel list
    python -m kestrel <analysis> <data_dir> [--show N] [--out PATH] [--master URL]

``--out`` writes the result as Parquet; otherwise ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from kestrel.jobs.registry import QUERIES

    parser = argparse.ArgumentParser(prog="kestrel")
    parser.add_argument("analysis", help="analysis name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    if args.analysis == "list":
        for name in sorted(QUERIES):
            print(name)
        return 0
    if args.analysis not in QUERIES or not args.data_dir:
        parser.error("give a known analysis and a data folder; see 'python -m kestrel list'")

    from pyspark.sql import SparkSession

    from kestrel.session import build_session

    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master, f"kestrel-{args.analysis}")
    try:
        result = QUERIES[args.analysis](spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
