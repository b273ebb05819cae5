"""Command line: run one job over a folder of tables and write or show its result.

    python -m aircask JOB TABLES [--out PATH] [--show N]

JOB is any job of the modules in `aircask.plans` that is a function of (spark, tables);
TABLES is the folder holding `<name>.parquet` tables. With --out the result is
written as parquet (the path must not exist yet); otherwise N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aircask.plans import air_quality, archive_jobs, pending_jobs, refresh, stream_jobs


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function taking (spark, tables)."""
    out = {}
    for module in (archive_jobs, pending_jobs, air_quality, refresh, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="aircask", description="Run one aircask job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"aircask-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
