"""Run one job from the command line.

    python -m cohortlens build_visits /data/ehr --out /shared/visits
    python -m cohortlens feature_importance /data/ehr --show 20
    python -m cohortlens --list

Parameters of a job can be passed as ``--param name=value`` (numbers are
parsed; anything else stays text).  Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
        returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
        if [p.name for p in params[:2]] == ["spark", "root"] and not required and returns_frame:
            names.append(name)
    return sorted(names)


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens", description="Run a cohortlens job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"cohortlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
