"""Command line: run one named job over a folder of tables.

    python -m brandscope JOB TABLES_DIR [--out OUT_DIR] [--show N] [--save PATH]

The job's result is shown (first N rows) and, with ``--save``, written as Parquet.
``python -m brandscope --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from brandscope.plans import jobs
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brandscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", default=None, help="folder for the job's written outputs")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--save", default=None, help="write the result here as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    from brandscope.session import build_session
    spark = build_session(args.master)
    job = jobs[args.job]
    kwargs = {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
