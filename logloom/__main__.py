"""Command line: ``python -m logloom <job> <data_dir> [--out FOLDER] [--show N]``.

Runs one named job on a local session (or the session of ``spark-submit``) and either
shows rows or writes the result as Parquet.
"""

from __future__ import annotations

import argparse

from logloom.plans.catalog import JOBS
from logloom.session import local_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="logloom")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet into this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args()
    spark = local_session()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
