"""Approximate operators stay within their stated bounds."""

import pandas as pd
from pyspark.sql import functions as F

from threatscope.operators.detectors import port_activity
from threatscope.operators.reports import top_threat_ips
from threatscope.operators.sketches import _task_summary, approx_port_activity, approx_top_threat_ips
from threatscope.sources.tables import netlogs

from .helpers import logs_df


def test_approx_port_activity_bounds(spark, sf_dir):
    logs = netlogs(spark, sf_dir)
    exact = port_activity(logs)
    est = approx_port_activity(logs)
    joined = exact.join(est, ["source_ip", "window_start", "window_end"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r["total_connections"] is not None
        d, e = r["distinct_ports"], r["distinct_ports_est"]
        if d <= 20:
            assert e == d
        assert abs(e - d) <= 0.25 * d


def test_approx_port_activity_large_groups(spark):
    rows = [{"timestamp": "2024-05-01 10:00:00", "source_ip": "x", "dest_ip": f"h:{i}", "protocol": "TCP"} for i in range(20000)]
    rows.append({"timestamp": "2024-05-01 10:00:00", "source_ip": "x", "dest_ip": "h:", "protocol": "TCP"})
    (r,) = approx_port_activity(logs_df(spark, rows)).collect()
    assert abs(r["distinct_ports_est"] - 20001) <= 0.1 * 20001


def check_top_bounds(spark, logs, capacity):
    threats = logs.where(F.col("threat_label").isin("suspicious", "malicious"))
    n = threats.count()
    exact = {r["source_ip"]: r["threat_count"] for r in threats.groupBy("source_ip").count().withColumnRenamed("count", "threat_count").collect()}
    est = approx_top_threat_ips(logs, 10, capacity).collect()
    assert len(est) == min(10, len(exact))
    bound = n / capacity
    for r in est:
        assert exact[r["source_ip"]] <= r["threat_count_est"] <= exact[r["source_ip"]] + bound
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {ip for ip, c in exact.items() if c > tenth + bound}
    assert must <= {r["source_ip"] for r in est}
    counts = [r["threat_count_est"] for r in est]
    assert counts == sorted(counts, reverse=True)


def test_approx_top_threat_ips_bounds(spark, sf_dir):
    logs = netlogs(spark, sf_dir)
    check_top_bounds(spark, logs, 1000)
    check_top_bounds(spark, logs.repartition(6), 20)
    exact = [tuple(r) for r in top_threat_ips(logs).collect()]
    assert [r["source_ip"] for r in approx_top_threat_ips(logs).collect()][:3] == [ip for ip, _ in exact][:3]


def test_a_task_keeps_a_fixed_number_of_counters(spark):
    """Many small batches of mostly new addresses, and ties for the last places."""
    batches = [pd.DataFrame({"source_ip": ["hot"] * 5 + [f"ip-{b}-{i}" for i in range(20)]}) for b in range(50)]
    (summary,) = _task_summary(10)(iter(batches))
    kept, floor = summary[~summary["is_floor"]], summary[summary["is_floor"]]["excess"].item()
    assert len(kept) == 10
    assert floor <= 50 * 25 / 10
    hot = kept.set_index("source_ip")["excess"]["hot"]
    assert hot <= 250 <= hot + floor
    ties = logs_df(spark, [{"source_ip": f"ip-{i}", "threat_label": "malicious"} for i in range(100)])
    assert len(approx_top_threat_ips(ties, 10, 20).collect()) == 10
