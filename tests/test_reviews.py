"""Hand-computed cases for target exposure, detector quality and lookup audits. All rows are made up for the tests."""

import datetime as dt

from threatscope.operators.classify import classify_attacks
from threatscope.operators.detector_quality import detector_quality
from threatscope.operators.exposure import target_exposure
from threatscope.operators.lookup_audit import lookup_audit

from .helpers import logs_df, naive_utc, ts

XSS = "/?q=<script>"


def test_ports_do_not_part_hosts(spark):
    addresses = ["10.20.0.1", "10.20.0.1:", "10.20.0.1:443", "fe80::1", None]
    logs = logs_df(spark, [{"dest_ip": a, "source_ip": "a", "request_path": XSS, "action": "Allowed"} for a in addresses])
    rows = {r.host: r for r in target_exposure(classify_attacks(logs)).collect()}
    assert {h: r.attack_rows for h, r in rows.items()} == {"10.20.0.1": 3, "fe80::1": 1}
    assert rows["fe80::1"].allowed_types == [] and rows["fe80::1"].allowed_rows == 0


def test_no_logs_give_eight_detectors_without_scores(spark):
    rows = detector_quality(logs_df(spark, [])).collect()
    assert len(rows) == 8
    assert {tuple(r)[1:] for r in rows} == {(0, 0, None, None)}


def test_alerts_flag_only_the_rows_they_counted(spark):
    blocked = {"source_ip": "a", "action": "blocked", "threat_label": "malicious"}
    rows = [blocked | {"timestamp": f"2024-03-01 10:00:{s:02}"} for s in (0, 15, 30, 45)]
    # The fifth attempt has no exact label: it helps to raise the alert but is not judged.
    rows.append(blocked | {"timestamp": "2024-03-01 10:00:59", "threat_label": "Malicious"})
    rows.append(blocked | {"timestamp": "2024-03-01 10:01:00"})
    rows.append(blocked | {"timestamp": "2024-03-01 10:00:20", "action": "allowed", "threat_label": "benign"})
    # A scan of 21 ports in one window, over two minutes.
    rows += [
        {"source_ip": None, "protocol": "tcp", "dest_ip": f"h:{p}", "timestamp": f"2024-03-01 11:0{p % 2}:00", "threat_label": "benign"}
        for p in range(21)
    ]
    found = {r.detector: (r.flagged_rows, r.flagged_threats, r.recall) for r in detector_quality(logs_df(spark, rows)).collect()}
    assert found["brute_force"] == (4, 4, 0.8)
    assert found["port_scan"] == (21, 0, 0.0)
    assert found["any"] == (25, 4, 0.8)


def test_volume_counts_fractions_of_seconds_and_times_before_1970(spark):
    epoch = ts("1970-01-01 00:00:00")
    times = [epoch - dt.timedelta(microseconds=1), epoch, epoch + dt.timedelta(seconds=9, microseconds=999_999), None, None]
    big = {"bytes_transferred": 6_000_000, "threat_label": "suspicious"}
    rows = [big | {"source_ip": "a", "timestamp": t} for t in times] + [big | {"source_ip": None, "timestamp": epoch}] * 2
    rows.append({"source_ip": "a", "timestamp": epoch, "threat_label": "suspicious"})
    found = {r.detector: (r.flagged_rows, r.flagged_threats, r.recall) for r in detector_quality(logs_df(spark, rows)).collect()}
    assert found["abnormal_volume"] == found["any"] == (2, 2, 0.25)


def test_alert_windows_share_one_sort(spark):
    plan = detector_quality(logs_df(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 3 and plan.count("Sort [") == 1


def test_audit_ends_with_the_request_and_starts_after_a_day(spark):
    stamps = ["2024-03-01 10:00:00", "2024-03-01 10:00:01", "2024-03-02 10:00:00", "2024-03-02 10:00:01"]
    logs = logs_df(spark, [{"source_ip": "a", "timestamp": s, "request_path": XSS, "threat_label": "suspicious"} for s in stamps])
    asked = [(1, " a\t", ts(stamps[2])), (2, "a", ts("2024-02-01 00:00:00")), (3, None, ts(stamps[2])), (4, "a", ts("2024-05-01 00:00:00"))]
    requests = spark.createDataFrame(asked, "query_id long, ip string, asked_at timestamp")
    rows = {r.query_id: r for r in lookup_audit(requests, classify_attacks(logs)).collect()}
    assert (rows[1].ip, rows[1].events, rows[1].attacks_24h, rows[1].attack_types_24h, rows[1].risk_score) == ("a", 3, 2, ["XSS"], 50.0)
    assert str(naive_utc(rows[1].last_seen)) == stamps[2]
    for i in (2, 3):
        assert tuple(rows[i])[3:] == (0, None, None, 0, [])
    assert (rows[4].events, rows[4].attacks_24h, rows[4].attack_types_24h) == (4, 0, [])
