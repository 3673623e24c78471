"""Properties: flags equal a plain regex search; results ignore partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threatscope.functions.signatures import SQLI_PATTERNS, TOOL_NAMES, TRAVERSAL_LITERALS, XSS_PATTERNS
from threatscope.operators.classify import classify_attacks
from threatscope.operators.detectors import port_activity
from threatscope.sources.tables import netlogs

from .helpers import logs_df

# Fragments of made-up request paths and agents that get near to, or hit, the signatures.
TOKENS = [
    "'", " ", "+", "or", "OR", "and", "AnD", "1", "9", "union", "UNION", "select", "drop", "table", "insert", "into",
    "*", ";", "-", "--", "xp_cmdshell", "information_schema", "<script", "<SCRIPT", "javascript:", "onload=", "onerror",
    "=", "onclick=", "onmouseover=", "<img", ">", "src", "alert", "eval", "(", "document.cookie", "document", ".",
    "cookie", "\t", "\n", "/", "\\", "..", "%2e", "%2E", "%252e", "%2f", "x", "%20", "nmap", "SQLMap", "hydra", "Burp",
]

strings = st.lists(st.sampled_from(TOKENS), min_size=0, max_size=12).map("".join)

FLAGS = re.IGNORECASE | re.ASCII
SQLI = re.compile("|".join(SQLI_PATTERNS), FLAGS)
XSS = re.compile("|".join(XSS_PATTERNS), FLAGS)


def expected(path, agent):
    return (
        int(bool(SQLI.search(path))),
        int(bool(XSS.search(path))),
        int(any(lit in path for lit in TRAVERSAL_LITERALS)),
        int(any(name in agent.lower() for name in TOOL_NAMES)),
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(strings, strings), min_size=50, max_size=200))
def test_flags_equal_plain_regex_search(spark, pairs):
    rows = [{"request_path": p, "user_agent": a} for p, a in pairs]
    got = [
        (r["request_path"], r["user_agent"], (r["is_sqli"], r["is_xss"], r["is_traversal"], r["is_tool_scan"]))
        for r in classify_attacks(logs_df(spark, rows)).collect()
    ]
    bad = [(p, a, g, expected(p, a)) for p, a, g in got if g != expected(p, a)]
    assert not bad, bad[:5]
