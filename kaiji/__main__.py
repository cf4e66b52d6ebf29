"""Run one job on a warehouse folder from the command line.

    python -m kaiji <job> <warehouse folder> [--output <path>] [--format parquet|csv|json] [--store <folder>]
    python -m kaiji --list

With ``--output`` the result is written there (the path must not exist yet);
without it the first rows are printed.  ``--store`` names the folder in which
products are kept from run to run.  Under ``spark-submit`` the cluster's
session settings apply; locally a ``local[*]`` session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kaiji.plans import extraction, jobs


def registry() -> dict:
    """Every public job function callable as ``(spark, folder)`` by name."""
    found = {}
    for module in (jobs, extraction):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and rest_have_defaults:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kaiji", description="Run a filing job on a warehouse folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="warehouse folder holding one Parquet table per name")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--store", help="folder that keeps stored products from run to run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs_by_name = registry()
    if args.list:
        for name, fn in sorted(jobs_by_name.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a folder are required")
    if args.job not in jobs_by_name:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from kaiji.session import build_session

    master = None if SparkSession.getActiveSession() or "--master" in sys.argv else "local[*]"
    spark = build_session(master)
    job = jobs_by_name[args.job]
    takes = inspect.signature(job).parameters
    kept = next((name for name in ("store_root", "state_root") if name in takes), None)
    if args.store and not kept:
        parser.error(f"{args.job} keeps nothing in a store")
    result = job(spark, args.folder, **({kept: args.store} if args.store else {}))
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
