"""Raw CSV lines: Spark parsing checked against Python's csv module row by row."""

import csv
import datetime as dt
import os
import re

import duckdb
import pytest

from threatscope.sources.csv_lines import parse_csv_lines, parse_event_time
from threatscope.sources.schema import EXPECTED_HEADER, LOG_COLUMNS
from threatscope.sources.validation import validate_csv_lines

from .conftest import data_root
from .helpers import naive_utc

STAMP = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$")
STAMP_FRACTION = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
INTEGER = re.compile(r"^-?[0-9]+$")


def brute_stamp(text, pattern=STAMP):
    if text is None or not pattern.match(text):
        return None
    body = text.replace("T", " ", 1)
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in body else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(body, fmt)
    except ValueError:
        return None


def brute_bytes(text):
    if text is None or not INTEGER.match(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def brute_fields(line):
    return next(csv.reader([line], quotechar='"', doublequote=True))


def data_lines(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_path, line_no, line FROM read_parquet('{folder}/csv_lines.parquet')").fetchall()
    out = []
    for path, no, line in rows:
        if line.endswith("\r"):
            line = line[:-1]
        if no == 1 or line == "":
            continue
        out.append((path, no, line))
    return out, {p: l for p, n, l in rows if n == 1}


def brute_parse(line):
    fields = [f if f != "" else None for f in brute_fields(line)]
    fields = (fields + [None] * 10)[:10]
    typed = dict(zip(LOG_COLUMNS, fields))
    typed["timestamp"] = brute_stamp(typed["timestamp"])
    typed["bytes_transferred"] = brute_bytes(typed["bytes_transferred"])
    return typed


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_matches_python_csv(spark, folder):
    path = os.path.join(data_root(), folder)
    lines, _ = data_lines(path)
    got = {
        (r["file_path"], r["line_no"]): r.asDict()
        for r in parse_csv_lines(spark.read.parquet(f"{path}/csv_lines.parquet")).collect()
    }
    assert len(got) == len(lines)
    mismatches = []
    for p, n, line in lines:
        want = brute_parse(line)
        have = got[(p, n)]
        have = {c: (naive_utc(have[c]) if c == "timestamp" else have[c]) for c in LOG_COLUMNS}
        if have != want:
            mismatches.append((p, n, line, have, want))
    assert not mismatches, mismatches[:3]


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_time_parse(spark, folder):
    path = os.path.join(data_root(), folder)
    lines, _ = data_lines(path)
    got = {(r["file_path"], r["line_no"]): (r["raw_timestamp"], naive_utc(r["event_time"]))
           for r in parse_event_time(spark.read.parquet(f"{path}/csv_lines.parquet")).collect()}
    for p, n, line in lines:
        raw = brute_fields(line)[0] or None
        assert got[(p, n)] == (raw, brute_stamp(raw, STAMP_FRACTION)), line


def brute_status(line, header):
    header = header[:-1] if header.endswith("\r") else header
    if header.lstrip("﻿") != EXPECTED_HEADER or header.count("﻿") > 1:
        return "header_mismatch"
    fields = brute_fields(line)
    if len(fields) != 10:
        return "field_count"
    if fields[0] != "" and brute_stamp(fields[0]) is None:
        return "bad_timestamp"
    if fields[7] != "" and brute_bytes(fields[7]) is None:
        return "bad_bytes"
    return "ok"


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_matches_brute_force(spark, folder):
    path = os.path.join(data_root(), folder)
    lines, headers = data_lines(path)
    got = {(r["file_path"], r["line_no"]): r["status"]
           for r in validate_csv_lines(spark.read.parquet(f"{path}/csv_lines.parquet")).collect()}
    want = {(p, n): brute_status(line, headers[p]) for p, n, line in lines}
    assert got == want
    assert set(want.values()) >= {"ok", "header_mismatch"}


def test_made_up_lines(spark):
    # Made-up raw lines: quoting, short and long rows, bad values, CR endings.
    header = EXPECTED_HEADER
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, '2024-05-01T10:00:00,1.1.1.1,2.2.2.2:80,TCP,allowed,benign,ids,12,"a, ""b""",/x'),
        ("f.csv", 3, "2024-05-01 10:00:00,1.1.1.1,2.2.2.2,TCP,allowed\r"),
        ("f.csv", 4, "N/A,1.1.1.1,,TCP,allowed,benign,ids,12.5,ua,/p,extra"),
        ("f.csv", 5, ""),
        ("f.csv", 6, "2024-02-30T10:00:00,,,,,,,99999999999999999999,,"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = {r["line_no"]: r for r in parse_csv_lines(df).collect()}
    assert sorted(got) == [2, 3, 4, 6]
    assert got[2]["user_agent"] == 'a, "b"' and got[2]["bytes_transferred"] == 12
    assert naive_utc(got[3]["timestamp"]) == dt.datetime(2024, 5, 1, 10) and got[3]["threat_label"] is None
    assert got[4]["timestamp"] is None and got[4]["bytes_transferred"] is None and got[4]["dest_ip"] is None
    assert got[6]["timestamp"] is None and got[6]["bytes_transferred"] is None
    status = {r["line_no"]: r["status"] for r in validate_csv_lines(df).collect()}
    assert status == {2: "ok", 3: "field_count", 4: "field_count", 6: "bad_timestamp"}


def test_swapped_header_binds_by_position(spark):
    # Made-up file whose header lists dest_ip before source_ip.
    swapped = "timestamp,dest_ip,source_ip,protocol,action,threat_label,log_type,bytes_transferred,user_agent,request_path"
    rows = [("s.csv", 1, swapped), ("s.csv", 2, "2024-05-01T10:00:00,10.0.0.9:22,192.0.2.7,SSH,blocked,malicious,ids,5,ua,/")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    (r,) = parse_csv_lines(df).collect()
    assert (r["source_ip"], r["dest_ip"]) == ("10.0.0.9:22", "192.0.2.7")
    assert {x["status"] for x in validate_csv_lines(df).collect()} == {"header_mismatch"}
