"""Run one job from the command line, for example with ``spark-submit``.

    python -m logstats JOB DATA_FOLDER [--output PATH] [--show N] [--param NAME=VALUE ...]

The job's result is written as Parquet to ``--output`` (overwriting it) or shown on the
console. ``--param`` passes keyword options to the job (values are read as JSON when they
parse, so ``--param n=5`` gives a number and ``--param hosts='["a.test"]'`` a list).
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logstats.plans import game, location, playback, text, traffic, usage
from logstats.streaming import jobs as streams

_MODULES = (usage, playback, location, traffic, game, text, streams)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public job functions of the job modules, by name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    found[name] = fn
    return found


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logstats", description="Run one logstats job.")
    parser.add_argument("job", help="job name, e.g. hotel_rate_bands")
    parser.add_argument("data", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--param", action="append", default=[], help="job option NAME=VALUE")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(jobs))}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"logstats-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
