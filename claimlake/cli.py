"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files claimlake.zip claimlake/cli.py operator_expense_stats \
        /lake/tables --output /lake/out/stats

The session's ``spark.checkpoint.dir`` (set with ``--conf``) is where stage
files, published tables and checkpoints go.  ``--show N`` prints the first rows
instead of writing.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from claimlake import queries
from claimlake.session import build_session


def jobs() -> dict:
    """Every job of ``claimlake.queries`` that takes (spark, base_dir)."""
    return {name: fn for name, fn in vars(queries).items()
            if inspect.isfunction(fn) and fn.__module__ == queries.__name__
            and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one claimlake job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    parser.add_argument("--run-id", help="incremental and streaming jobs: resume the run of this name")
    args = parser.parse_args(argv)
    # Under spark-submit the master comes from its --master option.
    spark = build_session(master=None)
    options = {"run_id": args.run_id} if args.run_id else {}
    result = jobs()[args.job](spark, args.base_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
