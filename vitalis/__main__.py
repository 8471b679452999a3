"""Command line: run one job over a folder of landed tables and write or show the result.

    python -m vitalis list
    python -m vitalis run training_load_daily /data/landed --out /data/tables/training_load
"""

from __future__ import annotations

import argparse
import sys

from .catalog import JOBS
from .session import local_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="vitalis")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding <table>.parquet landed tables")
    run.add_argument("--out", help="write the result as Parquet here (default: show 20 rows)")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"vitalis-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
