"""Run one skyframe job from the command line.

    python -m skyframe JOB TABLES_DIR [--output PATH] [--master URL] [--show N] [--explain]

``JOB`` is the name of any job in ``skyframe.plans`` (``python -m skyframe
--list`` prints them).  The result is written as Parquet to ``--output`` when
given, else its first ``--show`` rows are printed; ``--explain`` prints the
physical plan instead.  Jobs that write tables as part of their work (for
example the pointing table) still do so before the plan is shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skyframe.plans import archive, catalog, frames, runs, streams

PLAN_MODULES = (archive, catalog, frames, runs, streams)


def jobs() -> dict[str, object]:
    """Every ``(spark, tables_dir)`` job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or print its result."""
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m skyframe", description="Run one skyframe job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding fits_files, detector_runs, detections")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master URL (default: the session's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the job's physical plan instead of running it")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(known):
            print(name)
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error(f"choose a job from --list and give the tables folder (got {args.job!r})")

    from skyframe.session import get_session

    spark = get_session(args.master)
    result = known[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
