"""Attack signatures: the regular expressions and literals behind each flag.

Every pattern is an unanchored search of the raw, undecoded text. Nothing is
URL-decoded, trimmed or normalized, and there are no word boundaries, so
``union%20select`` is missed and ``retrieval(`` is flagged on purpose.

Repeated separators use the character class ``[\\s+]`` (white space or a plus
sign) rather than a repeated alternation group: Java evaluates a repeated group
recursively and a long run of separators in attacker-controlled text would
overflow the stack, while a repeated character class does not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL-injection signatures on request_path, matched ignoring case.
SQLI_PATTERNS = (
    r"'[\s+]*(or|and)[\s+]+'?[0-9]",
    r"union[\s+]+select",
    r"drop[\s+]+table",
    r"insert[\s+]+into",
    r"select[\s+]+\*",
    r"--(\s|$)",
    r";\s*drop",
    r"xp_cmdshell",
    r"information_schema",
)

# Cross-site-scripting signatures on request_path, matched ignoring case.
XSS_PATTERNS = (
    r"<script",
    r"javascript:",
    r"on(load|error|click|mouseover)=",
    r"<img[^>]+src",
    r"alert\s*\(",
    r"document\.cookie",
    r"eval\s*\(",
)

# Path-traversal literals on request_path, matched case-sensitively.
TRAVERSAL_LITERALS = ("../", "..\\", "%2e%2e%2f", "%252e")

# Attack and scanning tool names in user_agent, matched ignoring case.
TOOL_NAMES = (
    "sqlmap",
    "nikto",
    "nmap",
    "masscan",
    "dirbuster",
    "gobuster",
    "hydra",
    "metasploit",
    "burpsuite",
    "acunetix",
)


# Lower-case keywords that every SQL-injection match contains at least one of.
SQLI_KEYWORDS = ("'", "union", "drop", "insert", "select", "--", "xp_cmdshell", "information_schema")

# Lower-case keywords that every cross-site-scripting match contains at least one of.
XSS_KEYWORDS = ("<script", "javascript:", "onload=", "onerror=", "onclick=", "onmouseover=", "<img", "alert", "document.cookie", "eval")


def any_pattern(patterns: tuple[str, ...], ignore_case: bool) -> str:
    """One Java regex that searches for any of the patterns."""
    body = "|".join(f"(?:{p})" for p in patterns)
    return ("(?i)" if ignore_case else "") + body


def _contains_any(text: Column, literals: tuple[str, ...]) -> Column:
    expr = None
    for lit in literals:
        hit = text.contains(lit)
        expr = hit if expr is None else (expr | hit)
    return expr


@dataclass(frozen=True)
class SignatureRule:
    """A signature family: the flag it sets, the column it reads, what it seeks.

    A family is either a regex (``patterns``) or a set of literal substrings
    (``literals``). Regex families may name ``keywords``: lower-case
    substrings at least one of which occurs in every match. Rows containing
    none of them are settled with a fast substring scan and never reach the
    regex engine; the flag is the same either way.
    """

    attack_type: str
    flag: str
    column: str
    patterns: tuple[str, ...] = ()
    literals: tuple[str, ...] = ()
    ignore_case: bool = True
    keywords: tuple[str, ...] = ()

    @property
    def regex(self) -> str:
        """The whole family as one Java regex (literals quoted)."""
        if self.patterns:
            return any_pattern(self.patterns, self.ignore_case)
        return any_pattern(tuple(r"\Q" + lit + r"\E" for lit in self.literals), self.ignore_case)

    def flag_expr(self) -> Column:
        """1 on a hit, 0 on a miss, NULL when the input text is NULL."""
        text = F.col(self.column)
        folded = F.lower(text) if self.ignore_case else text
        if self.literals:
            hit = _contains_any(folded, tuple(x.lower() for x in self.literals) if self.ignore_case else self.literals)
        elif self.keywords:
            hit = F.when(_contains_any(folded, self.keywords), text.rlike(self.regex)).otherwise(F.lit(False))
        else:
            hit = text.rlike(self.regex)
        return F.when(text.isNotNull(), hit.cast("int"))


# Families in precedence order: the first family whose flag is 1 names the
# attack type of a row.
DEFAULT_RULES = (
    SignatureRule("SQLi", "is_sqli", "request_path", patterns=SQLI_PATTERNS, keywords=SQLI_KEYWORDS),
    SignatureRule("XSS", "is_xss", "request_path", patterns=XSS_PATTERNS, keywords=XSS_KEYWORDS),
    SignatureRule("PathTraversal", "is_traversal", "request_path", literals=TRAVERSAL_LITERALS, ignore_case=False),
    SignatureRule("ToolScan", "is_tool_scan", "user_agent", literals=TOOL_NAMES),
)

UNKNOWN = "Unknown"


def rule(flag: str) -> SignatureRule:
    """The default rule that sets ``flag``."""
    return next(r for r in DEFAULT_RULES if r.flag == flag)


def attack_type_expr(rules=DEFAULT_RULES) -> Column:
    """First family whose flag column is 1; NULL flags count as no hit."""
    expr = None
    for r in rules:
        hit = F.col(r.flag) == 1
        expr = F.when(hit, F.lit(r.attack_type)) if expr is None else expr.when(hit, F.lit(r.attack_type))
    return expr.otherwise(F.lit(UNKNOWN))
