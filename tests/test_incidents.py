"""Incidents, follow-ups, trends and moving threats against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest

from threatscope.operators.classify import classified_attacks, classify_attacks
from threatscope.operators.detectors import port_activity, port_scans
from threatscope.operators.incidents import attack_incidents, scan_followups
from threatscope.plans import runs
from threatscope.sources.tables import netlogs

from .helpers import logs_df, naive_utc

HOUR = dt.timedelta(hours=1)


def attack(ip, stamp, path="/?q=<script>", size=10):
    return {"source_ip": ip, "timestamp": stamp, "request_path": path, "bytes_transferred": size}


@pytest.fixture(scope="module")
def attacks(spark, small_dir):
    rows = classified_attacks(classify_attacks(netlogs(spark, small_dir))).collect()
    by_ip = defaultdict(list)
    for r in rows:
        if r.source_ip is not None and r.timestamp is not None:
            by_ip[r.source_ip].append((naive_utc(r.timestamp), r.attack_type, r.bytes_transferred))
    return {ip: sorted(found, key=lambda x: x[0]) for ip, found in by_ip.items()}


def test_incidents_equal_a_walk_over_the_rows(spark, small_dir, attacks):
    expected = set()
    for ip, rows in attacks.items():
        parts = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - parts[-1][-1][0] >= HOUR / 2:
                parts.append([])
            parts[-1].append(row)
        for part in parts:
            sizes = [b for _, _, b in part if b is not None]
            types = tuple(sorted({t for _, t, _ in part}))
            expected.add((ip, part[0][0], part[-1][0], len(part), types, sum(sizes) if sizes else None))
    found = runs.attack_incidents(spark, small_dir).collect()
    assert {(r[0], naive_utc(r[1]), naive_utc(r[2]), r[3], tuple(r[4]), r[5]) for r in found} == expected
    assert len(found) == len(expected)


def test_exactly_half_an_hour_starts_an_incident(spark):
    stamps = ["2024-03-01 10:10:00", "2024-03-01 10:39:59", "2024-03-01 11:09:59", "2024-03-01 11:39:58"]
    logs = logs_df(spark, [attack("a", s, size=None) for s in stamps] + [attack(None, stamps[0]), attack("a", None)])
    rows = attack_incidents(classify_attacks(logs)).orderBy("incident_start").collect()
    assert [(r.attack_rows, r.total_bytes) for r in rows] == [(2, None), (2, None)]


def test_followups_equal_a_search_per_alert(spark, small_dir, attacks):
    expected = {}
    for r in port_scans(port_activity(netlogs(spark, small_dir))).collect():
        if r.source_ip is not None:
            end = naive_utc(r.window_end)
            after = [x for x in attacks.get(r.source_ip, []) if end <= x[0] < end + 24 * HOUR]
            first = min((x[0] for x in after), default=None)
            expected[r.source_ip, naive_utc(r.window_start)] = (r.distinct_ports, len(after), first, sorted({x[1] for x in after}))
    rows = runs.scan_followups(spark, small_dir).collect()
    assert {(r[0], naive_utc(r[1])): (r[2], r[3], naive_utc(r[4]), r[5]) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_followups_begin_with_the_end_of_the_scan(spark):
    sweep = [{"source_ip": "a", "timestamp": "2024-03-01 10:01:00", "protocol": "TCP", "dest_ip": f"h:{p}"} for p in range(21)]
    stamps = ["2024-03-01 10:04:59", "2024-03-01 10:05:00", "2024-03-02 10:04:59", "2024-03-02 10:05:00"]
    logs = logs_df(spark, sweep + [attack("a", s) for s in stamps])
    row = scan_followups(port_scans(port_activity(logs)), classify_attacks(logs)).collect()
    assert [(r.attack_rows, r.attack_types) for r in row] == [(2, ["XSS"])]
