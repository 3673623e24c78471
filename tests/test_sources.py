"""Round trips for views, fallbacks and the date-partitioned layout."""

import os

import pytest
from pyspark.sql import functions as F

from threatscope.sources.partitioned import ingest_partitioned, partition_counts, read_partitions
from threatscope.sources.tables import netlogs
from threatscope.sources.views import read_with_fallback, view_row_count, write_view, write_with_fallback

from .helpers import logs_df
from .test_reports import ROWS


def test_view_round_trip(spark, scratch):
    df = logs_df(spark, ROWS)
    path = write_view(df, f"{scratch}/v")
    write_view(df.limit(2), path)
    assert view_row_count(spark, path).first()["row_count"] == 2


def test_read_fallback(spark, scratch):
    path = write_view(logs_df(spark, ROWS), f"{scratch}/second")
    df, used = read_with_fallback(spark, [f"{scratch}/missing", path])
    assert used == path and df.count() == 5
    with pytest.raises(Exception):
        read_with_fallback(spark, [f"{scratch}/missing", f"{scratch}/missing2"])


def test_write_fallback_under_regular_file(spark, scratch):
    blocker = os.path.join(scratch, "blocker")
    with open(blocker, "w") as f:
        f.write("not a folder")
    used = write_with_fallback(logs_df(spark, ROWS), [f"{blocker}/view", f"{scratch}/second"])
    assert used == f"{scratch}/second"
    assert spark.read.parquet(used).count() == 5


def test_non_io_errors_are_not_swallowed(spark, scratch):
    bad = logs_df(spark, ROWS).select(F.col("timestamp"), F.col("timestamp"))
    with pytest.raises(Exception) as info:
        write_with_fallback(bad, [f"{scratch}/a", f"{scratch}/b"])
    assert not os.path.exists(f"{scratch}/b")
    assert "timestamp" in str(info.value)


def test_partitioned_ingest_by_day_and_month(spark, scratch):
    df = logs_df(spark, ROWS)
    root = ingest_partitioned(df, f"{scratch}/byday", grain="day")
    days = {(r["year"], r["month"], r["day"]) for r in spark.read.parquet(root).select("year", "month", "day").distinct().collect()}
    assert days == {(2024, 5, 1), (2024, 5, 2), (None, None, None)}
    assert read_partitions(spark, root, 2024, 5, 1).count() == 3


def test_rerun_replaces_only_touched_partitions(spark, sf_dir, scratch):
    logs = netlogs(spark, sf_dir)
    root = ingest_partitioned(logs, f"{scratch}/bymonth")
    before = {(r["year"], r["month"]): r["row_count"] for r in partition_counts(spark, root).collect()}
    april = logs.where((F.col("timestamp") >= "2024-04-01") & (F.col("timestamp") < "2024-05-01"))
    ingest_partitioned(april, root)
    after = {(r["year"], r["month"]): r["row_count"] for r in partition_counts(spark, root).collect()}
    assert after == before
    assert sum(after.values()) == logs.count()


def test_slice_prunes_partitions(spark, sf_dir, scratch):
    root = ingest_partitioned(netlogs(spark, sf_dir), f"{scratch}/pruned")
    df = read_partitions(spark, root, 2024, 4)
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]", 1)[0]
    assert "year" in filters and "= 2024" in filters and "month" in filters and "= 4" in filters
