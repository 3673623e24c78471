from collections import defaultdict

from threatscope.llm.mixing import mix_sources, planned_copies
from threatscope.llm.repeated_lines import drop_repeated_lines
from threatscope.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, source string, n_lines string"
LINE = "a line that many documents share"


def brute_force_lines(docs):
    """(doc_id, text, n_lines, n_dropped) by counting every line in plain Python."""

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(list)
    for i, (doc_id, text, *_) in enumerate(docs):
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append((doc_id if doc_id is not None else -1, i))
    rows = []
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)])[0] in (doc_id, -1)
        ]
        rows.append((doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return rows


def test_repeated_lines_equal_brute_force(spark):
    docs = [
        (1, f"{LINE}\nown text\n\n{LINE.upper()} \n", "a", "x"),
        (2, f"\t{LINE}\nÉ own text of the second one", "a", "x"),
        (3, f"first\n{LINE}\n{LINE}\nlast", "a", "x"),
        (4, LINE, "b", "x"),
        (5, f"{LINE}\nend", "b", "x"),
        (6, None, None, None),
        (7, "", "a", "x"),
        (8, "ÉTÉ LONG ENOUGH TO COUNT HERE", "a", "x"),
        (9, "été long enough to count here", "a", "x"),
        (10, "Été long enough to count here", "a", "x"),
        (11, "short line\n" * 300, "a", "x"),
        (None, f"{LINE}\nno id", "a", "x"),
        (None, "a line that only rows without an id hold", "a", "x"),
        (None, "a line that only rows without an id hold", "a", "x"),
        (None, "a line that only rows without an id hold", "a", "x"),
    ]
    found = drop_repeated_lines(spark.createDataFrame(docs, DOCS))
    rows = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(rows, key=order) == sorted(brute_force_lines(docs), key=order)
    assert found.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_that_repeat_a_doc_id_are_one_document(spark):
    other = "another line that many documents share"
    docs = [
        (1, f"{LINE}\nfirst text of the first document"),
        (1, f"second text of the first document\n{LINE}\n{other}"),
        (2, f"{LINE}\n{other}"),
        (3, f"{other}\nthird"),
    ]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    # Two documents hold the first line, three the other one.
    expected = [docs[0], (1, f"second text of the first document\n{LINE}"), (2, LINE), docs[3]]
    assert sorted((r.doc_id, r.text) for r in found) == sorted(expected)
    # Each row loses lines at its own places only.
    docs = [(1, f"{LINE}\na line that only one row holds"), (1, f"another line that only one row holds\n{LINE}"), (2, LINE), (3, LINE)]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = [(1, "a line that only one row holds"), (1, "another line that only one row holds"), (2, ""), (3, LINE)]
    assert sorted((r.doc_id, r.text) for r in found) == sorted(expected)


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.com", "/x", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    expected = {
        "http://a.net/en/1": ("a.net", "/en/1", "a.net/en/", "allow"),
        "https://www.A.net/fr/": ("www.a.net", "/fr/", "net/", "block"),
        "http://xa.net/en/1": ("xa.net", "/en/1", "net/", "block"),
        "http://b.com/xyz?q=/": ("b.com", "/xyz", "b.com/x", "block"),
        "http://b.com?/x": ("b.com", "", None, "allow"),
        "http://notb.com/x": ("notb.com", "/x", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://" + "a." * 3000 + "net/#x": ("a." * 3000 + "net", "/", "net/", "block"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(1, u, "old") for u in [*expected, None, "http://a.net/en/1"]], "id long, url string, rule string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(expected) + 2
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected[r.url]
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_mix_meets_its_targets(spark):
    docs = [(i, "w " * (1 + i * 7 % 90), f"s{i % 4}", None) for i in range(9000)]
    docs += [(9000 + i, "a b c", None, None) for i in range(5)] + [(None, None, "s0", None), (None, "", "s0", None)]
    frame = spark.createDataFrame(docs, DOCS)
    plan = planned_copies(frame).collect()
    assert sum(r.n_rows for r in plan) == len(docs)
    taken, targets = defaultdict(int), {}
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size * r.n_rows
        targets[r.source] = r.target
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 90, source
    total = sum(len((t or "").split()) for _, t, *_ in docs)
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    # Weights 5, 2, 1, 5, 2 in order of name, NULL last; NULL can take no more than three times its 15 words.
    left = total - 45
    assert abs(targets["s0"] - left * 5 / 13) < 1e-3 and abs(targets["s2"] - left / 13) < 1e-3 and targets[None] == 45
    assert sorted(map(tuple, planned_copies(frame).collect()), key=str) == sorted(map(tuple, plan), key=str)
    mixed = mix_sources(frame)
    assert mixed.columns == frame.columns
    assert mixed.count() == sum(r.copies * r.n_rows for r in plan)
    assert mix_sources(frame.limit(0)).count() == 0
