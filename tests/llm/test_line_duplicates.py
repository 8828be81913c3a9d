from collections import defaultdict

from fieldwork.llm import line_duplicates
from fieldwork.llm.line_duplicates import LineRule, drop_shared_lines

SPACE = " \t\n\x0b\f\r"


def plain_version(rows, min_chars, min_documents):
    """Every line compared with every document."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or len(holders[key(line)]) < min_documents or max(holders[key(line)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def some_rows(prose):
    shared = [prose(12, 900 + k) for k in range(6)]
    rows = [(None, shared[0]), (0, None), (1, ""), (2, "\n\n"), (3, "short\nshort"), (500, shared[1] + "\n" + shared[1])]
    for i in range(10, 60):
        lines = [prose(9, i * 10 + k) for k in range(i % 4)]
        lines += [shared[0].upper() + " \t", "short", f"\x0b{shared[i % 6]}\r", "É" * 39, "é" * 40, shared[0]]
        rows.append((i, "\n".join(lines)))
    rows.append((70, "\n".join([shared[2]] + ["own line that nobody else has, number %d" % k for k in range(300)] + [shared[0], ""])))
    return rows + [rows[20], (30, shared[3])]  # a repeated row, and an id with a second text


def result(spark, rows, **rule):
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in rows], "doc_id long, text string, position int, text_key string")
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_shared_lines(spark, docs, LineRule(**rule)).collect()), key=str)


def test_equals_a_plain_version(spark, prose):
    rows = some_rows(prose)
    for min_chars, min_documents in ((40, 5), (5, 2), (40, 51)):
        assert result(spark, rows, min_chars=min_chars, min_documents=min_documents) == plain_version(rows, min_chars, min_documents)


def test_frequent_and_rare_lines_are_judged_alike(spark, prose, monkeypatch):
    rows = some_rows(prose)
    for step, share in ((1, 0.0), (1, 1.0)):  # most keys pre-aggregated, then all of them ranged
        monkeypatch.setattr(line_duplicates, "SAMPLE_STEP", step)
        monkeypatch.setattr(line_duplicates, "FREQUENT_SHARE", share)
        assert result(spark, rows) == plain_version(rows, 40, 5)


def test_empty_table(spark):
    assert result(spark, []) == []
