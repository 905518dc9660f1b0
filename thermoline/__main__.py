"""Run one job over a folder of input tables from the command line.

    python -m thermoline JOB TABLES_DIR [--live] [--root PATH] [--out PATH] [--show N]

``JOB`` is any function of ``thermoline.plans.table_queries``,
``analytics_queries`` or ``fetch_queries`` taking ``(spark, tables_dir)``.  With
``--live`` a fetch job calls the weather service; ``--root`` names the folder
in which ``full_refresh`` keeps its tables from run to run.  The
result is shown, or written as Parquet to ``--out``.  Jobs that write keep
their tables under ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from thermoline.plans import analytics_queries, fetch_queries, table_queries


def _job(name: str):
    for module in (fetch_queries, table_queries, analytics_queries):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="thermoline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--live", action="store_true", help="fetch from the weather service, not from recorded answers")
    parser.add_argument("--root", help="folder of the tables that full_refresh keeps")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"thermoline-{args.job}").getOrCreate()
    options = {k: v for k, v in (("live", args.live), ("root", args.root)) if v}
    df = _job(args.job)(spark, args.tables_dir, **options)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
