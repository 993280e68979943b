"""Run one job from the command line.

    python -m cloudtally JOB DATA_DIR [--output PATH] [--show N] [--master URL]

Writes the job's result as Parquet to ``--output`` (replacing it), or prints
its first ``--show`` rows. ``python -m cloudtally --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cloudtally import jobs
from cloudtally.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cloudtally", description="Run one billing analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name (see --list) and a data folder")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
