"""Reports, timelines and cells on a five-row log with hand-computed results."""

import datetime as dt

import pytest

from threatscope.operators import reports

from .helpers import logs_df

ROWS = [
    {"timestamp": "2024-05-01 10:05:00", "source_ip": "192.0.2.1", "threat_label": "malicious", "log_type": "firewall", "bytes_transferred": 100},
    {"timestamp": "2024-05-01 10:55:00", "source_ip": "192.0.2.1", "threat_label": "malicious", "log_type": "firewall", "bytes_transferred": 300},
    {"timestamp": "2024-05-01 11:00:00", "source_ip": "192.0.2.2", "threat_label": "suspicious", "log_type": "ids", "bytes_transferred": 600},
    {"timestamp": "2024-05-02 00:00:00", "source_ip": "192.0.2.3", "threat_label": "benign", "log_type": "application", "bytes_transferred": None},
    {"timestamp": None, "source_ip": "192.0.2.2", "threat_label": "malicious", "log_type": "ids", "bytes_transferred": 200},
]


@pytest.fixture()
def logs(spark):
    return logs_df(spark, ROWS)


def test_bytes_by_threat_label(logs):
    out = {r["threat_label"]: r for r in reports.bytes_by_threat_label(logs).collect()}
    m = out["malicious"]
    assert (m["count"], m["avg_bytes"], m["min_bytes"], m["max_bytes"], m["total_bytes"], m["stddev_bytes"]) == (3, 200.0, 100, 300, 600, 100.0)
    assert out["suspicious"]["count"] == 1 and out["suspicious"]["stddev_bytes"] is None
    b = out["benign"]
    assert (b["count"], b["avg_bytes"], b["total_bytes"]) == (1, None, None)


def test_traffic_share_and_summary(logs):
    got = [tuple(r) for r in reports.traffic_share(logs).orderBy("log_type").collect()]
    assert got == [
        ("application", 1, None, None, None),
        ("firewall", 2, 200.0, 400, 33.33),
        ("ids", 2, 400.0, 800, 66.67),
    ]
    s = reports.traffic_summary(logs).first()
    assert (s["total_records"], s["total_bytes"], s["log_type_groups"]) == (5, 1200, 3)


def test_rounding_is_exact_half_away_from_zero(spark):
    from threatscope.operators.rounding import round_ratio
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (1005, 1000)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, 1.01]


def test_top_threat_ips_tie_break(logs):
    assert [tuple(r) for r in reports.top_threat_ips(logs, k=1).collect()] == [("192.0.2.1", 2)]


def test_top_k_plans_keep_k_rows_per_task(spark, sf_dir):
    from threatscope.operators.classify import classify_attacks
    from threatscope.sources.tables import netlogs

    logs = netlogs(spark, sf_dir)
    for df in (reports.top_threat_ips(logs), reports.top_ip_profiles(classify_attacks(logs)), reports.top_sqli_paths(logs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
