"""Command line: ``python -m matchday refresh|query|list``.

    python -m matchday refresh --input /data/raw --target /data/published [--enforce-gate]
    python -m matchday query group_standings --input /data/raw [--show 20]
    python -m matchday list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from matchday import jobs
from matchday.plans import quality, refresh


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matchday")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild and publish every table")
    r.add_argument("--input", required=True)
    r.add_argument("--target", required=True)
    r.add_argument("--enforce-gate", action="store_true", help="exit non-zero when a quality check fails")
    q = sub.add_parser("query", help="run one query and print its rows")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    spark = SparkSession.builder.appName("matchday").getOrCreate()
    if args.command == "refresh":
        try:
            refresh.full_refresh(spark, args.input, args.target, fail_on_quality=args.enforce_gate).show(50, False)
        except quality.QualityGateError as exc:
            print(exc, file=sys.stderr)
            return 2
        return 0
    if args.name not in _job_names():
        parser.error(f"unknown query {args.name}")
    getattr(jobs, args.name)(spark, args.input).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
