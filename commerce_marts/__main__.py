"""Run one job from the command line.

    python -m commerce_marts plans.warehouse.build_warehouse --source /data/raw --out /data/wh
    python -m commerce_marts plans.listings.listing_current_state --source /data/raw --show 20

The job is named by its module path under ``commerce_marts`` and function name; it receives
``(spark, source_dir)``; jobs that maintain tables put them under ``--out``. Results are
written as Parquet to ``--save`` when given, otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m commerce_marts")
    parser.add_argument("job", help="module path and function, e.g. plans.listings.listing_current_state")
    parser.add_argument("--source", required=True, help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="folder for the tables a job maintains")
    parser.add_argument("--save", help="write the job's result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    parser.add_argument("--master", help="Spark master, where it is not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"commerce_marts.{module_name}"), func_name)
    spark = build_session(master=args.master)
    kwargs = {}
    if args.out:
        accepted = inspect.signature(job).parameters
        if "out_dir" in accepted:
            kwargs["out_dir"] = args.out
        elif "target" in accepted:
            kwargs["target"] = f"{args.out.rstrip('/')}/{func_name}"
        else:
            parser.error(f"{args.job} maintains no table; use --save for its result")
    result = job(spark, args.source, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
