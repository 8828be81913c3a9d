import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from fieldwork.llm.fill_in_middle import ByteMarks, MiddleRule, as_words, fill_in_middle, mark_characters, mark_equal, restored_text


def plain_version(doc_id, text, percent=100):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(t in text for t in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version_and_turn_back(spark, documents, prose):
    texts = [None, "", "\n", "\n\n\n", "no end", "a\nb", "a\r\nb\n", "text with <S> inside\n", "<", "<\n<P\n>\nS>", "é\n漢字\n😀\n\n" * 9]
    texts += ["\n".join(prose(k % 9, 60 * s + k) for k in range(s)) for s in range(60)]
    texts += [prose(200_000, 3).replace(" ", "\n")]
    for percent in (100, 40):
        rule = MiddleRule(percent=percent)
        made = fill_in_middle(documents(texts), rule)
        rows = made.withColumn("back", restored_text(F.col("output"), F.col("form"), rule)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, texts[r.doc_id], percent)
            assert r.back == (texts[r.doc_id] or "")
        assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_marks_equal_a_byte_by_byte_search():
    rng = np.random.default_rng(1)
    for size in (0, 1, 7, 8, 9, 500):
        data = rng.choice(np.array([9, 10, 11, 138, 0, 127, 128, 192, 255], np.uint8), size)
        for marks, wanted in ((mark_equal(as_words(data), 10), data == 10), (mark_characters(as_words(data)), (data & 0xC0) != 0x80)):
            found, places = ByteMarks(marks), np.flatnonzero(wanted)
            assert found.find(np.arange(len(places))).tolist() == places.tolist()
            assert found.count_before(np.arange(size + 1)).tolist() == np.append(0, np.cumsum(wanted)).tolist()


def test_rows_without_id_and_an_empty_table(spark, documents):
    assert fill_in_middle(documents([])).count() == 0
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    assert len({r.output for r in fill_in_middle(docs).collect()}) == 1
