"""Run one job from the command line.

    python -m gatehouse directory.user_directory /data/accounts --out /data/reports/users
    python -m gatehouse sessions.check_claims /data/accounts --show 20

The job is ``<module>.<function>`` of :mod:`gatehouse.plans`; its result is
written to ``--out`` (Parquet, or JSON lines with ``--format json``), shown,
or only counted.
"""

from __future__ import annotations

import argparse
import importlib

from gatehouse.config import build_session
from gatehouse.sources.snapshots import export_json


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gatehouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of gatehouse.plans, e.g. directory.user_directory")
    parser.add_argument("base", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"gatehouse.plans.{module_name}"), function_name)
    spark = build_session(master=args.master, app_name=f"gatehouse {args.job}")
    result = job(spark, args.base)
    if args.out and args.format == "json":
        export_json(result, args.out)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
