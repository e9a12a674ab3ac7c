"""Run one job from the command line.

    python -m rowkeeper JOB ROOT [--out PATH] [--show N] [--master URL]

JOB is the name of a job in ``rowkeeper.plans`` (``python -m rowkeeper
--list`` prints them), ROOT the folder holding the tables as
``<name>.parquet``.  The result is written to ``--out`` as Parquet, or its
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import rowkeeper.plans
from rowkeeper.session import build_session


def jobs() -> dict:
    """Every ``job(spark, root, ...)`` function of the plans modules, by name."""
    found = {}
    for info in pkgutil.iter_modules(rowkeeper.plans.__path__):
        module = importlib.import_module(f"rowkeeper.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowkeeper", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
