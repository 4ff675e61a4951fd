"""Run one job over a data folder from the command line.

    python -m adlens.cli city_funnel_report hdfs:///ads/2026-11-07 \
        --output hdfs:///reports/city_funnel --format parquet

A folder of raw text files becomes the typed log that the other jobs read:

    python -m adlens.cli ingest_text_log hdfs:///incoming/2026-11-07 \
        --output hdfs:///ads/2026-11-07/adlog.parquet

Without ``--output`` the job runs for its own side effects (database reports,
stores, streams) and its result is only counted.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import audience, geo, identity, ingest, reports, streams, tagging


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of :mod:`adlens.plans` that runs from ``(spark, data_dir)`` alone."""
    found = {}
    for module in (reports, ingest, geo, tagging, identity, audience, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and optional_rest:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="adlens", description="Run one adlens job over a data folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder of <table>.parquet inputs, or of text files for ingest_text_log")
    parser.add_argument("--output", help="where to write the job's result; must not exist yet")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
