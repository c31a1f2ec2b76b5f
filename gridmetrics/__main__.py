"""Run one job from the command line and write its result as Parquet.

    spark-submit -m gridmetrics JOB SOURCE_DIR OUTPUT_DIR
    python -m gridmetrics mart_daily_intensity /data/grid /data/out/mart_daily_intensity
"""

from __future__ import annotations

import argparse
import inspect

from gridmetrics import jobs
from gridmetrics.session import build_session


def available_jobs() -> dict:
    return {n: f for n, f in vars(jobs).items()
            if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
            and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"]}


def main(argv=None) -> None:
    known = available_jobs()
    ap = argparse.ArgumentParser(prog="gridmetrics", description="Run a gridmetrics job.")
    ap.add_argument("job", choices=sorted(known))
    ap.add_argument("source_dir", help="folder with raw_*.parquet and feed_responses.parquet")
    ap.add_argument("output_dir", help="a new folder for the result, written as Parquet")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    ap.add_argument("--root", help="folder that keeps a run's zones and tables for the next run (jobs that load)")
    ap.add_argument("--strict", action="store_true", help="fail when a data check fails (jobs that check)")
    args = ap.parse_args(argv)
    options = {k: v for k, v in (("root", args.root), ("strict", args.strict)) if v}
    unknown = options.keys() - inspect.signature(known[args.job]).parameters.keys()
    if unknown:
        ap.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    # The output folder must not exist yet: the launcher never replaces what it did not write.
    known[args.job](spark, args.source_dir, **options).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
