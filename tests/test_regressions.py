"""Cases where a second micro-batch, a large group or the session zone changed results."""

import datetime as dt
import glob
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from threatscope.functions.timeutil import parse_utc, utc_date, utc_text
from threatscope.operators.detectors import abnormal_volume, brute_force, port_activity, port_scans
from threatscope.operators.rounding import round_ratio
from threatscope.plans import jobs
from threatscope.session import shared_table
from threatscope.sources.csv_lines import read_logs_csv
from threatscope.sources.partitioned import ingest_partitioned
from threatscope.sources.schema import EXPECTED_HEADER
from threatscope.sources.tables import load
from threatscope.sources.validation import validate_csv_lines

from .helpers import logs_df, ts


def test_ratios_of_large_groups_round_exactly(spark):
    pairs = [(10_000_051_000, 10_000_001), (1005, 1000), (-1005, 1000), (10**12 - 1, 10**12), (7, 0)]
    rows = spark.createDataFrame(pairs, "n long, d long").withColumn("r", round_ratio(F.col("n"), F.col("d"))).collect()
    for r in rows[:-1]:
        exact = int(abs(Fraction(r.n, r.d)) * 100 + Fraction(1, 2)) / 100
        assert r.r == (exact if r.n > 0 else -exact)
    assert rows[0].r == 1000.0 and rows[-1].r is None


def test_utc_text_in_a_skipped_hour(spark):
    skipped = dt.datetime(2024, 3, 10, 2, tzinfo=dt.timezone.utc)
    ts = F.timestamp_seconds(F.lit(int(skipped.timestamp())))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Europe/Paris"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = spark.range(1).select(utc_text(ts), utc_date(ts)).first()
            assert tuple(row) == ("2024-03-10 02:00:00", dt.date(2024, 3, 10))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_fractions_are_cut_to_microseconds(spark):
    text = F.lit("2024-05-01T10:00:00.123456789")
    assert spark.range(1).select(F.unix_micros(parse_utc(text, allow_fraction=True)) % 1_000_000).first()[0] == 123456


def test_jobs_read_csv_files_like_lines(spark, scratch):
    # Made-up files: a byte-order mark, blank or T in times, CR endings, a swapped header.
    swapped = EXPECTED_HEADER.replace("source_ip,dest_ip", "dest_ip,source_ip")
    files = {
        "a.csv": ["\ufeff" + EXPECTED_HEADER, '2024-05-01 10:00:00,1.1.1.1,2.2.2.2:80,TCP,allowed,malicious,ids,12,"a, ""b""",/x', ""],
        "b.csv": [swapped + "\r", "2024-05-01T11:00:00,3.3.3.3,4.4.4.4,TCP,allowed,malicious,ids,x,ua,/y\r", "N/A,5.5.5.5\r"],
    }
    folder = Path(scratch) / "csv"
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes("\n".join(lines).encode())
    rows = [(name, n, line.rstrip("\n")) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    logs = jobs.read_job_logs(spark, [f"{scratch}/missing", str(folder)])
    assert sorted(map(str, logs.collect())) == sorted(map(str, read_logs_csv(lines).collect()))
    top = jobs.top10_malicious_ips(logs, scratch).views["top10_ips"]
    assert {r.source_ip for r in spark.read.parquet(top).collect()} == {"1.1.1.1", "3.3.3.3"}


def test_bare_quotes_do_not_hide_a_comma(spark):
    # Made-up lines of ten and of nine fields with a quote inside two unquoted fields.
    full = '2024-05-01T10:00:00,1.1.1.1,,TCP,allowed,benign,ids,12,5" disk,/a"b'
    rows = [("f", 1, EXPECTED_HEADER), ("f", 2, full), ("f", 3, full.replace("ids,", ""))]
    checked = validate_csv_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string"))
    assert {r.line_no: r.status for r in checked.collect()} == {2: "ok", 3: "field_count"}


def test_scattered_rows_without_time_land_in_few_files(spark, scratch):
    rows = [{"source_ip": str(i), "timestamp": None if i % 2 else "2024-05-01 10:00:00"} for i in range(80)]
    ingest_partitioned(logs_df(spark, rows).repartition(40), f"{scratch}/landed")
    files = glob.glob(f"{scratch}/landed/**/*.parquet", recursive=True)
    assert 2 <= len(files) <= 4


def test_shared_table_goes_when_its_block_ends(spark):
    rows = spark.range(5)
    with pytest.raises(ValueError), shared_table(rows, "numbers") as stored:
        files = stored.inputFiles()
        assert stored.count() == 5 and files
        raise ValueError("a reader failed")
    assert not any(Path(f.removeprefix("file://")).exists() for f in files)
