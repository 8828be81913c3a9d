import re
from collections import Counter

from fieldwork.llm import decontamination
from fieldwork.llm.decontamination import LeakRule, common_words, find_leaks, without_leaks
from fieldwork.llm.html_text import visible_text
from fieldwork.llm.license_scan import PHRASES, scan_licenses

import numpy as np


def test_phrases_equal_a_plain_search_and_notices_are_named(spark, documents, prose):
    texts = [None, "", "cc", "CC-BY cc by by cc by", "General public\nlicense. general general public license",
             "This work is licensed under the GNU General Public License, version 3.", prose(3000, 1) + " All rights reserved.",
             "Licensed under the Apache License, Version 2.0.", "all rights all rights reserved reserved", "écc by", "the mit license and the of"]
    rows = {r.doc_id: r for r in scan_licenses(spark, documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((label, k) for phrase, label in PHRASES.items() for k in range(len(words))
                      if words[k:k + len(phrase.split())] == phrase.split())
        assert rows[i].n_words == len(words)
        assert sorted((p.label, p.first_word) for p in rows[i].phrases) == want
    assert "gpl-3.0" in {s.label for s in rows[5].spans} and "apache-2.0" in {s.label for s in rows[7].spans}
    assert not rows[10].spans and not rows[6].spans


def test_gnu_notices_bear_their_own_name_and_version(spark, documents):
    header = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version. "
              "See the GNU {}General Public License for more details. You should have received a copy of the GNU {}General Public License.")
    cases = [("program", "", "3", "gpl-3.0"), ("program", "", "2", "gpl-2.0"), ("program", "Affero ", "3", "agpl-3.0"),
             ("library", "Lesser ", "2.1", "lgpl-2.1"), ("library", "Lesser ", "3", "lgpl-3.0"), ("program", "Lesser ", "3", "lgpl-3.0"),
             ("library", "Library ", "2", "lgpl-2.0"), ("library", "Lesser ", "2", "lgpl-2.0")]
    texts = [header.format(work, name, version, name, name) for work, name, version, _ in cases]
    texts += [texts[0] + " " + texts[3], texts[0].replace("either version 3 of the License, or (at your option) any later version", ""),
              "Use it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."]
    want = [{label} for *_, label in cases] + [{"gpl-3.0", "lgpl-2.1"}, set(), {"gpl-2.0"}]
    found = {r.doc_id: {s.label for s in r.spans} for r in scan_licenses(spark, documents(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_common_words_equals_the_quadratic_table():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = rng.integers(0, 8, rng.integers(1, 90)), rng.integers(0, 8, rng.integers(0, 90))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_words(a, b) == table[-1, -1]


def test_leaks_are_found_through_changed_words(spark, documents, prose):
    items = [prose(20 + 3 * s, 100 + s) for s in range(12)] + [None, "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, planted = [None, "", "short"], set()
    for s in range(40):
        words = prose(300, s).split()
        if s % 2:
            item = items[s % 12].split()
            if s % 3 == 0:
                item[5] = "changed"
                item.insert(9, "added")
            words[7 * s:7 * s] = item
            planted.add((len(texts), s % 12))
        texts.append(" ".join(words))
    found = find_leaks(spark, documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert find_leaks(spark, documents([]), benchmark).count() == 0
    assert find_leaks(spark, documents(texts), benchmark.limit(0)).count() == 0


def test_a_leak_is_found_without_its_rarest_words(spark, documents, prose):
    item = [f"word{i}" for i in range(15)]
    common = [w for i, w in enumerate(item) if i not in (2, 3, 4, 5, 6)]
    texts = [prose(40, s) + " " + " ".join(reversed(common)) for s in range(20)]
    changed = ["other" if i in (2, 4, 6) else w for i, w in enumerate(item)]
    texts += [" ".join([prose(60, 50), *item, prose(60, 51)]), " ".join([prose(60, 52), *changed, prose(60, 53)])]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in find_leaks(spark, documents(texts), benchmark).collect()} == {20, 21}


def test_the_latent_space_learns_from_the_passages_of_all_texts(spark, documents):
    item = [f"w{i}" for i in range(12)]
    texts = [f"w{i % 7} other w{i % 5} w{i % 7}" for i in range(20_400)] + ["other", None, " ".join(["w3", *["x"] * 31, *["x"] * 32, "w4", "w5"])]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    bench, = decontamination._read_benchmark(benchmark, "item_id", "text", LeakRule())
    term = dict(zip(item, bench.term_of(bench.items[0]).tolist()))
    counts, passages = decontamination._read_texts(spark, bench, documents(texts).fillna("", "text"))
    want, holding = Counter(), Counter()
    for words in ((text or "").split() for text in texts):
        holding.update({term[w] for w in words if w in term})
        for at in range(0, len(words), 32):
            if own := sorted(term[w] for w in words[at:at + 32] if w in term):
                want[tuple(own)] += 1
    found = Counter()
    for own, cells in passages.collect():
        own, cells = np.frombuffer(own, np.int32), np.frombuffer(cells, np.uint16)
        for row in range(cells[-1] // len(own) + 1):
            found[tuple(sorted(own[cells[cells // len(own) == row] % len(own)].tolist()))] += 1
    assert found == want and sum(found.values()) == 20_402
    assert counts.tolist() == [holding[t] for t in range(len(item))] + [len(texts)]


def test_page_layout():
    page = """<head><title>t</title></head><h1>A &amp; B</h1><p>One <b>two</b>\nthree<p>Next<br>line
      <ul><li>a<li>b<ol><li>c<li>d</ol></ul><table><tr><th>Name<th>Qty<tr><td>fig, dried<td>12</table>
      <div hidden>no</div><div style="display: none">no <p>no</div><script>if (a < b) "</p>"</script><pre>  x\n y</pre>1 < 2"""
    assert visible_text(page) == ("A & B\n\nOne two three\n\nNext\nline\n\n- a\n- b\n  1. c\n  2. d\n\nName        Qty\n"
                                  "fig, dried  12\n\n  x\n y\n\n1 < 2")


def test_only_attributes_hide_not_words_in_their_values():
    for shown in ('title="The hidden cost"', "data-note='a hidden gem'", 'title="set style=display:none"', "class=hidden", 'data-style="display:none"'):
        assert visible_text(f"<div {shown}>seen <b>too</b></div>") == "seen too"
    for unseen in ("hidden", 'id="a"hidden', 'HIDDEN=""', "class=a hidden", "style=display:none", "style='color: red; visibility : hidden'"):
        assert visible_text(f"<div {unseen}>not <b>seen</b></div>") == ""


def test_rows_without_a_table_keep_their_cells():
    assert visible_text("<tr><td>b</td></tr>") == "b"
    assert visible_text("<table><tr><td>a</table><tr><td>b<td>c</tr><tr><th>d</tr>after") == "a\n\nb  c\nd\nafter"
    assert visible_text("<table><tr><td>a<td>b</table>") == "a  b"


def test_an_open_head_ends_where_the_page_begins():
    for start in ("<head><title>t</title>", "<html><head><meta charset=utf-8><noscript><img src=x></noscript><title>t</title>\n<style>b {}</style>"):
        assert visible_text(start + "<p>text") == visible_text(start + "text") == visible_text(start + "</head><body>text") == "text"
        assert visible_text(start + "< 1") == "< 1"


def test_preformatted_text_and_implied_ends_at_any_depth():
    assert visible_text("<pre><code><div><span><em>a  b\n  c</em></span></div></code></pre>") == "a  b\n  c"
    assert visible_text("<ul><li>" + "<b>" * 500 + "x<li>y</ul>") == "- x\n- y"
    assert visible_text("<div>" * 1000 + "<ul><li>a<li>b</ul><table><tr><td>x<td>y</table>") == "- a\n- b\n\nx  y"


def test_cells_over_several_columns_and_rows():
    page = ("<table><tr><th colspan=2>name of both<th>n<tr><td>a<td>b<td>1<tr><td rowspan='2'>c<td>d<td>2<tr><td>e<td>3"
            "<tr><td colspan=0>f<td colspan=x>g<td>4</table>")
    assert visible_text(page) == "name of both  n\na  b          1\nc  d          2\n   e          3\nf  g          4"
    assert visible_text("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>") == "a  b\n   c\n   d"
    assert visible_text("<table><tr><td colspan=1000>a<td>b</table>") == "a  b"


def test_items_are_numbered_as_the_page_says():
    assert visible_text("<ol start=5><li>a<li value=9>b<li>c</ol><ol start=0><li>z</ol>") == "5. a\n9. b\n10. c\n\n0. z"
    assert visible_text("<ol start=-1><li>a<li value=x>b<ul><li value=7>c</ul></ol>") == "-1. a\n0. b\n   - c"


def test_very_deep_and_wide_markup_keeps_its_text():
    for part in ("<ul><li>x ", "<table><tr><td>x ", "<tr><td rowspan=9999 colspan=1000>x ", "<td colspan=1000>x ", "<div hidden></div><div>x "):
        text = visible_text("<table>" * part.startswith("<tr>") + part * 2000)
        assert text.count("x") == 2000 and len(text) < 1_000_000


def test_odd_pages_do_not_fail():
    assert visible_text(None) == visible_text("") == visible_text("<!-- open") == ""
    assert visible_text("<ul><li>" * 3000 + "x").endswith("x")
    assert visible_text("</p></table></li>a<td>b</td>") .split() == ["a", "b"]
    assert visible_text('<a href="x>y') == "" or "y" in visible_text('<a href="x>y')


def test_short_items_count_only_word_by_word(spark, documents):
    benchmark = spark.createDataFrame([(1, "Seven green, lamps"), (2, "owl"), (3, "..."), (4, "seven")], "item_id int, text string")
    texts = ["we saw seven green lamps and seven green lamps", "green lamps seven", "seven green", "an owl", "OWL", "owls", None]
    found = {(r.doc_id, r.item_id, r.first_word, r.last_word) for r in find_leaks(spark, documents(texts), benchmark).collect()}
    assert found == {(0, 1, 2, 4), (0, 4, 2, 2), (1, 4, 2, 2), (2, 4, 0, 0), (3, 2, 1, 1), (4, 2, 0, 0)}


def test_a_benchmark_searched_in_parts_finds_the_same(spark, documents, prose, monkeypatch):
    items = [prose(20, 100 + s) for s in range(9)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [prose(50, s) + " " + items[s % 9] + " " + prose(50, 50 + s) if s % 2 else prose(120, s) for s in range(30)]
    found = lambda: {(r.doc_id, r.item_id) for r in find_leaks(spark, documents(texts), benchmark).collect()}
    assert found() == {(s, s % 9) for s in range(1, 30, 2)}
    monkeypatch.setattr("fieldwork.llm.decontamination.PART_CELLS", 200)
    assert found() == {(s, s % 9) for s in range(1, 30, 2)}
    assert {r.doc_id for r in without_leaks(spark, documents(texts), benchmark).collect()} == set(range(0, 30, 2))
