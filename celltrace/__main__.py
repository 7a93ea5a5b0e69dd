"""Run one job from the command line.

    python -m celltrace plans.detection.cell_detect_day /data/lake --param date=2025-03-04 \
        --output /data/out/cell_detect_day --show 20

The job is named by its module path under ``celltrace`` and function name.
Parameters are passed as ``name=value`` (integers are converted).  The result
is written as Parquet to ``--output`` if given, and ``--show`` prints that
many rows; otherwise the row count is printed.
"""

from __future__ import annotations

import argparse
import importlib

from celltrace.session import build_session


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m celltrace", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.detection.cell_detect_tightest")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"celltrace.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.output:
        print(result.count())


if __name__ == "__main__":
    main()
