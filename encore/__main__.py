"""Command line: list the jobs, or run one over a folder of input tables.

    python -m encore list
    python -m encore run JOB FOLDER [--target PATH] [--output PATH] [--show N]

A job's result is written as Parquet to ``--output`` (replacing it), or its
first rows are printed with ``--show``. ``--target`` is the location of the tables
that a load job fills; later runs that name it continue there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from encore.jobs import analytics, audits, catalogue, columns, incremental, lasting, loads, star, warehousing

MODULES = [star, columns, audits, analytics, catalogue, loads, warehousing, lasting, incremental]


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="encore")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--target")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m encore list'")
    if args.target and "target" not in inspect.signature(table[args.job]).parameters:
        parser.error(f"{args.job} has no target")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    result = table[args.job](spark, args.folder, **({"target": args.target} if args.target else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
