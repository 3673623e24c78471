"""Run one query over a folder of landed tables and print its rows.

    python -m threatscope top_ip_profiles /data/landed
    python -m threatscope batch_views_refresh /data/landed --rows 50

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are taken from the Spark configuration in
effect (``spark-defaults.conf`` or the submit options).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from threatscope.plans import runs
from threatscope.streaming import runs as stream_runs


def find_query(name: str):
    """The query function of that name, batch or streaming."""
    fn = getattr(runs, name, None) or getattr(stream_runs, name, None)
    if fn is None or name.startswith("_") or not callable(fn):
        raise SystemExit(f"unknown query: {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, run the query and print its rows."""
    parser = argparse.ArgumentParser(prog="threatscope", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, for example top_ip_profiles")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"threatscope-{args.query}").getOrCreate()
    find_query(args.query)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
