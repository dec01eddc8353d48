"""Run a job from the command line.

    python -m moodwave list
    python -m moodwave summary.sentiment_summary /data/feed --show 20
    python -m moodwave summary.sentiment_summary /data/feed --out /shared/summary --format parquet
    python -m moodwave summary.sentiment_summary_from_files /data/feed --word-files /data/words

A job is named `<module>.<function>` after its place in moodwave.plans. On a
cluster, submit this module with spark-submit; the session comes from the
cluster and spark.checkpoint.dir must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

import moodwave.plans as plans


def _jobs() -> dict[str, object]:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"moodwave.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodwave", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="'list', or a job named <module>.<function>")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--word-files", help="folder of word-list files, for summary.sentiment_summary_from_files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format when --out is given")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = SparkSession.builder.appName(f"moodwave {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, *([args.word_files] if args.word_files else []))
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
