"""Run one job from the command line.

    spark-submit --py-files clickstar.zip -m clickstar daily_active_users /data/star --show 30
    python -m clickstar load_star /data/star --output /data/out/load_star

The data folder holds the project's tables as ``<name>.parquet``. The result is
shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from clickstar import jobs
from clickstar.session import build_session


def available_jobs() -> dict:
    """Every public job of ``clickstar.jobs`` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and show or write its result."""
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="clickstar", description="Run a clickstar job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_folder")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
