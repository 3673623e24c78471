"""Row comparison between Spark results and DuckDB results."""

import datetime as dt
import math

import duckdb

TABLES = ("netlogs", "csv_lines", "log_messages", "serving_cells", "ip_queries")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if v is None:
        return ("0", None)
    return ("v", v)


def _sort_key(row):
    return tuple((k, repr(x)) for k, x in row)


def same_value(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(same_value(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def rounded_key(row):
    out = []
    for k, x in row:
        if k == "f":
            out.append((k, round(x, 6)))
        else:
            out.append((k, repr(x)))
    return tuple(out)


def compare(spark_rows, duck, ordered=False):
    """Return a list of differences (empty when the row sets agree)."""
    a = [tuple(norm(v) for v in r) for r in spark_rows]
    b = [tuple(norm(v) for v in r) for r in duck]
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    if not ordered:
        a = sorted(a, key=rounded_key)
        b = sorted(b, key=rounded_key)
    diffs = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same_value(p, q) for p, q in zip(x, y)):
            diffs.append(f"{x} != {y}")
            if len(diffs) > 5:
                break
    return diffs
