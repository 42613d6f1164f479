"""Run one job from the command line.

    python -m clickloom --list
    python -m clickloom top_categories /data/tables --show 10
    python -m clickloom word_count /data/tables --output /data/reports/word_count

Without ``--output`` the first ``--show`` rows are printed; with it, the
whole result is written as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from clickloom import jobs
from clickloom.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickloom", description="Run one clickloom job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this new folder")
    parser.add_argument("--work-dir", default=None, help="folder in which a load, merge or stream continues")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return
    if args.job not in names or not args.tables_dir:
        parser.error(f"give a job ({', '.join(names)}) and a tables folder")
    job = getattr(jobs, args.job)
    if args.work_dir and "work_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no progress, so it takes no --work-dir")
    spark = build_session(args.master, app_name=f"clickloom-{args.job}")
    result = job(spark, args.tables_dir, **({"work_dir": args.work_dir} if args.work_dir else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
