"""Run a job from the command line.

    python -m larder JOB TABLES [--show N] [--output PATH] [--param name=value ...]
    spark-submit --py-files larder.zip larder/__main__.py JOB TABLES [...]

JOB is a function of ``larder.jobs`` (for example ``top_categories`` or
``refresh_warehouse``), TABLES the folder of input Parquet tables.  Without
``--output`` the first N rows are printed; with it the result is written as
Parquet (replacing PATH).  ``--param`` passes keyword arguments; values are
read as Python literals when possible (``k=20``, ``prune=True``).
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession

from larder import jobs


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    available = _jobs()
    parser = argparse.ArgumentParser(prog="python -m larder", description="Run a larder job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder of the input Parquet tables; a dump file for dump_to_marts; the dataset for jobs that only read stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"larder-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
