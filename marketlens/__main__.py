"""Run one job from the command line.

    python -m marketlens JOB BASE_DIR [--as-of DAY] [--start DAY] [--end DAY] [--threshold N] [--category NAME] [--cap N]
                         [--show N] [--output PATH] [--master URL]

Reads the tables under BASE_DIR (``<BASE_DIR>/<table>.parquet``), runs JOB with its scheduled parameters, or with those
given here where the job has them (``--as-of today`` is the day of the run), and either prints the first N rows or writes the whole result as Parquet to PATH. ``python -m marketlens --list`` prints the
job names. Under spark-submit, leave out ``--master`` and the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens import jobs
from marketlens.session import build_session


#: Job parameters that can be given on the command line.
PARAMETERS = ["as_of", "start", "end", "threshold", "category_name", "cap"]


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description="Run one marketplace analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", help="write the whole result as Parquet to this path (replacing it)")
    parser.add_argument("--master", help="Spark master, for example local[*]; default: the session's own")
    parser.add_argument("--as-of", help="day whose birthdays count, as 2020-02-13, or today")
    parser.add_argument("--start", help="first day of the sales period")
    parser.add_argument("--end", help="last day of the sales period (its first instant only)")
    parser.add_argument("--threshold", type=int, help="orders that a seller must exceed")
    parser.add_argument("--category", dest="category_name", help="exact category name")
    parser.add_argument("--cap", type=int, help="listings per search term")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.base_dir:
        parser.error(f"give a job name and a base folder; jobs: {', '.join(names)}")
    job = getattr(jobs, args.job)
    given = {x: v for x in PARAMETERS if (v := getattr(args, x)) is not None}
    if unknown := set(given) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    if given.get("as_of") == "today":
        given["as_of"] = None
    result = job(build_session(args.master), args.base_dir, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
