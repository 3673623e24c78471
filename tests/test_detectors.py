"""Port-scan, brute-force and volume detectors on planted bursts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from threatscope.functions.network import dest_port
from threatscope.operators.detectors import (
    abnormal_volume,
    brute_force,
    port_activity,
    port_scan_count,
    port_scans,
    sliding_port_scans,
)

from .helpers import logs_df

IP = "203.0.113.9"


def sweep(n_ports, start="2024-05-01 10:00:00", protocol="TCP", host="10.0.0.9", port_base=1000, ip=IP, step=10, with_port=True):
    import datetime as dt

    from .helpers import ts

    t0 = ts(start)
    rows = []
    for i in range(n_ports):
        dest = f"{host}:{port_base + i}" if with_port else f"10.0.{i // 250}.{i % 250 + 1}"
        rows.append({"timestamp": t0 + dt.timedelta(seconds=(i * step) % 300), "source_ip": ip, "dest_ip": dest, "protocol": protocol})
    return rows


def alerts(spark, rows):
    return port_scans(port_activity(logs_df(spark, rows))).collect()


def test_21_ports_alert_and_20_do_not(spark):
    assert len(alerts(spark, sweep(21))) == 1
    twenty_twice = sweep(20) + sweep(20, start="2024-05-01 10:00:01")
    assert alerts(spark, twenty_twice) == []


def test_protocol_case_and_other_protocols(spark):
    mixed = sweep(21)
    for i, r in enumerate(mixed):
        r["protocol"] = "tcp" if i % 2 else "TCP"
    assert len(alerts(spark, mixed)) == 1
    assert alerts(spark, sweep(21, protocol="HTTP")) == []
    assert alerts(spark, sweep(21, protocol="TCP ")) == []


def test_sweep_split_across_boundary(spark):
    rows = sweep(11, start="2024-05-01 10:04:59", step=0) + sweep(11, start="2024-05-01 10:05:00", step=0, port_base=2000)
    assert alerts(spark, rows) == []
    sliding = sliding_port_scans(logs_df(spark, rows)).collect()
    assert len(sliding) >= 1 and all(r["distinct_ports"] == 22 for r in sliding)


@pytest.mark.parametrize("window, slide", [("5 minutes", "1 minute"), ("5 minutes", "2 minutes"), ("1 hour", "90 seconds")])
def test_sliding_activity_equals_a_count_per_window(spark, window, slide):
    length, step = {"5 minutes": 300, "1 hour": 3600}[window], {"1 minute": 60, "2 minutes": 120, "90 seconds": 90}[slide]
    times = [-1, 0, 59, 60, 299, 300, 301, 301, 3599, 3600, 7205]
    rows = [(t, ip, port) for t in times for ip in ("a", None) for port in ("10.0.0.1:80", f"10.0.0.1:{t % 7}", None)]
    rows += [(None, "a", "10.0.0.1:1"), (60, "a", "10.0.0.1:80")]
    ports, totals = defaultdict(set), Counter()
    for t, ip, port in rows:
        for start in range((t - length) // step * step + step, t + 1, step) if t is not None else ():
            totals[ip, start] += 1
            ports[ip, start] |= {port.split(":")[1]} if port else set()
    logs = spark.createDataFrame(rows, "t long, source_ip string, dest_ip string").select(
        F.timestamp_seconds("t").alias("timestamp"), "source_ip", "dest_ip", F.lit("tcp").alias("protocol")
    )
    found = port_activity(logs, window, slide).select(
        "source_ip", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "distinct_ports", "total_connections"
    )
    expected = [(ip, start, start + length, len(ports[ip, start]), n) for (ip, start), n in totals.items()]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_sliding_windows_do_not_multiply_rows(spark):
    plan = sliding_port_scans(logs_df(spark, sweep(21)))._jdf.queryExecution().executedPlan().toString()
    # An Expand node copies each row once for every window that it lies in.
    assert "Expand" not in plan and "Generate explode" in plan


def test_hosts_without_port_count_as_ports(spark):
    assert len(alerts(spark, sweep(21, with_port=False))) == 1
    same_port = [dict(r, dest_ip=f"10.0.1.{i}:443") for i, r in enumerate(sweep(21))]
    assert alerts(spark, same_port) == []


def test_null_dest_and_null_timestamps(spark):
    rows = sweep(21) + [{"timestamp": "2024-05-01 10:01:00", "source_ip": IP, "dest_ip": None, "protocol": "TCP"}]
    (row,) = alerts(spark, rows)
    assert (row["distinct_ports"], row["total_connections"]) == (21, 22)
    no_time = [dict(r, timestamp=None) for r in sweep(21)]
    assert port_activity(logs_df(spark, no_time)).count() == 0


def test_alert_count_two_windows(spark):
    rows = sweep(21) + sweep(21, start="2024-05-01 10:10:00")
    row = port_scan_count(port_scans(port_activity(logs_df(spark, rows)))).first()
    assert (row["alert_count"], row["distinct_ips"]) == (2, 1)


def test_dest_port_tokens(spark):
    df = spark.createDataFrame([("10.0.0.1:",), ("::1",), ("2001:db8::1",), ("10.0.0.1:443",), ("10.0.0.1",), (None,)], "d string")
    got = [r[0] for r in df.select(dest_port(df["d"])).collect()]
    assert got == ["", "", "db8", "443", "10.0.0.1", None]


def test_brute_force_threshold(spark):
    five = [{"timestamp": f"2024-05-01 10:00:{s:02d}", "source_ip": "198.51.100.1", "action": "blocked"} for s in range(0, 50, 10)]
    four = [{"timestamp": f"2024-05-01 10:00:{s:02d}", "source_ip": "198.51.100.2", "action": "blocked"} for s in range(0, 40, 10)]
    other = [{"timestamp": "2024-05-01 10:00:30", "source_ip": "198.51.100.2", "action": "Blocked"}]
    out = brute_force(logs_df(spark, five + four + other)).collect()
    assert [(r["source_ip"], r["attempts"]) for r in out] == [("198.51.100.1", 5)]


def test_volume_strictly_above_cap(spark):
    rows = [
        {"timestamp": "2024-05-01 10:00:01", "source_ip": "a", "bytes_transferred": 6_000_000},
        {"timestamp": "2024-05-01 10:00:09", "source_ip": "a", "bytes_transferred": 4_000_001},
        {"timestamp": "2024-05-01 10:00:01", "source_ip": "b", "bytes_transferred": 10_000_000},
        {"timestamp": "2024-05-01 10:00:09", "source_ip": "c", "bytes_transferred": 6_000_000},
        {"timestamp": "2024-05-01 10:00:10", "source_ip": "c", "bytes_transferred": 6_000_000},
    ]
    out = abnormal_volume(logs_df(spark, rows)).collect()
    assert [(r["source_ip"], r["total_bytes"]) for r in out] == [("a", 10_000_001)]
