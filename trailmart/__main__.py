"""Run one warehouse job from the command line.

    spark-submit --conf spark.checkpoint.dir=hdfs:///wh/ckpt --py-files trailmart.zip \
        trailmart/__main__.py refresh_warehouse hdfs:///lake/raw
    python -m trailmart sku_profitability /data/raw --output /data/reports/sku_profitability

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (overwriting that folder).
"""

from __future__ import annotations

import argparse
import inspect

from trailmart import jobs
from trailmart.session import build_session

HELPERS = {"warehouse", "checked_tables"}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trailmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("feed_dir", help="folder holding the raw feed tables (<feed>.parquet), or the landed files for refresh_from_landing")
    parser.add_argument("--warehouse", help="lasting folder of the stored tables, for the jobs that refresh them")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = build_session(f"trailmart-{args.job}")
    if spark.sparkContext.getCheckpointDir() is None:
        parser.error("set spark.checkpoint.dir to a folder shared by all executors")
    options = {"warehouse_dir": args.warehouse} if args.warehouse else {}
    result = getattr(jobs, args.job)(spark, args.feed_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
