import re
from collections import Counter

import pytest

from fieldwork.llm.quality_rules import RULES, STRICT, Policy, ablation, passes, quality_ledger
from fieldwork.llm.url_filter import UrlRule, UrlTrie, filter_urls


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_ledger_equals_plain_counts(spark, documents, prose):
    texts = [None, "", " \n\t ", "a", "a b", "a b c a b c a", "x x x x x", "é\u00a0b | # <t>\r\nq\n\nq\nq", "one\x0btwo\x0cthree",
             prose(20_000, 3), prose(60, 4) + "\n" + prose(60, 4), *(prose(80, s) for s in range(10))]
    for r in quality_ledger(documents(texts)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id])


def test_policies_and_ablation_follow_the_bits(spark, documents, prose):
    ledger = quality_ledger(documents(["too short", "again " * 80, "w#%$ " * 60, *(prose(80, s) for s in range(4))]))
    assert ledger.filter(passes(STRICT)).count() == 4
    assert ledger.filter(passes(Policy("none", ()))).count() == 7
    effect = {r.rule: (r.failed, r.rejected_alone) for r in ablation(ledger, STRICT).collect()}
    assert set(effect) == {name for name, _ in RULES}
    assert effect["few_words"] == (1, 1) and effect["symbols"] == (1, 0) and effect["repeated_phrases"] == (2, 1)


def longest_rule(rules, host, path):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


RULE_LIST = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"),
             UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block"), UrlRule("a.com", "/d", "allow"),
             UrlRule("com", "/de/long/path", "allow"), UrlRule("b.a.com", "", "block")]


def test_urls_equal_a_search_through_all_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://Example.ORG/es/x?q#f", "http://example.org/es", "http://x.example.org/en/12/3",
            "http://badexample.org/es/1", "https://org", "https://org/", "http://q.com/de/long/path2", "http://a.com/de/1",
            "http://b.a.com?x=/de/", "http://b.a.com/de/", "x://y://z/fr/", "http://É.com/fr/\n/x", "http://com:80/fr/", "http://q.com#/fr/"]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    for r in filter_urls(spark, rows, RULE_LIST, default="unknown").collect():
        _, found, rest = (r.url or "").partition("://")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0]) if found else ""
        path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
        want = longest_rule(RULE_LIST, host, path)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == ((want.host + want.path, want.verdict) if want else (None, "unknown")), r.url


def test_contradicting_rules_are_refused():
    with pytest.raises(ValueError):
        UrlTrie([UrlRule("a.org", "/", "allow"), UrlRule("a.org", "/", "block")])
