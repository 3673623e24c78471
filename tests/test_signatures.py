"""Signature flags and attack classification on hand-made strings."""

import pytest

from threatscope.operators.classify import classified_attacks, classify_attacks, flag_sqli, flag_tool_scan, flag_traversal, flag_xss

from .helpers import logs_df

# Made-up request paths and agents exercising each signature, with near misses.
CASES = [
    (flag_sqli, "is_sqli", "request_path", ["a' OR 1=1", "'+and+'2", "1+UNION+SELECT+a", "drop table t", "insert+into+t",
                                             "select+*", "id=1--", "1-- x", "; drop", ";dropdown", "xp_cmdshell", "INFORMATION_SCHEMA"],
     ["' or 'a'='a", "union%20select", "union all select a", "droptable", "select*", "/a--b", "1--+", ";+drop", "/admin/login.php"]),
    (flag_xss, "is_xss", "request_path", ["<SCRIPT>", "javascript:x", "onload=x", "onerror=x", "onclick=x", "onmouseover=x",
                                           "<img src=x>", "alert (1)", "document.cookie", "eval(x)", "retrieval(1)"],
     ["%3Cscript%3E", "onfocus=x", "onload =x", "<img>src", "/alerts", "document_cookie"]),
    (flag_traversal, "is_traversal", "request_path", ["../a", "..\\a", "%2e%2e%2f", "%252e"], ["%2E%2E%2F", "..%2f"]),
    (flag_tool_scan, "is_tool_scan", "user_agent",
     ["sqlmap", "NIKTO", "Nmap", "masscan/1.3", "DirBuster", "gobuster", "hydra", "Metasploit", "burpsuite", "ACUNETIX", "SQLMAP"],
     ["curl/8.4", "Burp Suite"]),
]


@pytest.mark.parametrize("op,flag,column,hits,misses", CASES, ids=[c[1] for c in CASES])
def test_flags(spark, op, flag, column, hits, misses):
    rows = [{column: s} for s in hits + misses] + [{column: None}]
    out = {r[column]: r[flag] for r in op(logs_df(spark, rows)).collect()}
    assert {s: out[s] for s in hits} == {s: 1 for s in hits}
    assert {s: out[s] for s in misses} == {s: 0 for s in misses}
    assert out[None] is None


def test_long_separator_runs_do_not_overflow(spark):
    # Made-up hostile input: a very long run of separators between keywords.
    path = "'" + "+" * 200_000 + "or" + " " * 200_000 + "1"
    row = classify_attacks(logs_df(spark, [{"request_path": path}])).first()
    assert row["is_sqli"] == 1


def test_precedence_and_nulls(spark):
    rows = [
        {"request_path": "../<script>;drop", "user_agent": "sqlmap"},
        {"request_path": "../<script>", "user_agent": "sqlmap"},
        {"request_path": "../a", "user_agent": "sqlmap"},
        {"request_path": None, "user_agent": "Nmap"},
        {"request_path": "/nmap", "user_agent": "curl"},
        {"request_path": None, "user_agent": None},
    ]
    got = [
        (r["is_sqli"], r["is_xss"], r["is_traversal"], r["is_tool_scan"], r["attack_type"])
        for r in classify_attacks(logs_df(spark, rows)).collect()
    ]
    assert got == [
        (1, 1, 1, 1, "SQLi"),
        (0, 1, 1, 1, "XSS"),
        (0, 0, 1, 1, "PathTraversal"),
        (None, None, None, 1, "ToolScan"),
        (0, 0, 0, 0, "Unknown"),
        (None, None, None, None, "Unknown"),
    ]


def test_classified_attacks_keeps_any_label_and_repeats(spark):
    rows = [
        {"request_path": "../a", "threat_label": "benign"},
        {"request_path": "../a", "threat_label": "benign"},
        {"request_path": "/", "threat_label": "malicious"},
    ]
    out = classified_attacks(classify_attacks(logs_df(spark, rows)))
    assert out.count() == 2
    assert len(out.columns) == 15


def test_classification_is_one_projection(spark, sf_dir):
    from threatscope.sources.tables import netlogs

    plan = classify_attacks(netlogs(spark, sf_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
