import re
from itertools import combinations

import pytest

from fieldwork.llm import near_duplicates
from fieldwork.llm.near_duplicates import NearDuplicateRule, near_duplicate_groups


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    sets = [(i, shingle_set(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets}


def variants(prose):
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three", prose(20_000, 1)]
    for seed in range(6):
        words = prose(150, seed).split()
        for k in range(8):  # chains of texts that each differ a little from the last
            texts.append(" ".join(words))
            words[17 * k] = f"changed{k}"
    return texts + texts[10:14]


def test_groups_equal_all_pairs_comparison(spark, documents, prose):
    texts = variants(prose)
    for percent in (80, 85):
        got = near_duplicate_groups(spark, documents(texts), NearDuplicateRule(percent)).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(list(enumerate(texts)), percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


@pytest.mark.parametrize("limit, size", [("TILE_SHINGLES", 300), ("TILE_TEXTS", 3)])
def test_buckets_cut_into_tiles_lose_no_link(spark, documents, prose, monkeypatch, limit, size):
    monkeypatch.setattr(f"fieldwork.llm.near_duplicates.{limit}", size)
    texts = variants(prose)
    got = near_duplicate_groups(spark, documents(texts), NearDuplicateRule(85)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(list(enumerate(texts)), 85)


def test_empty_table(spark, documents):
    assert near_duplicate_groups(spark, documents([])).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark, prose):
    words = prose(100, 5).split()
    near = " ".join([*words[:50], "changed", *words[51:]])
    rows = [(8, prose(100, 4)), (8, " ".join(words)), (9, near), (None, near), (None, prose(40, 6)), (3, " ".join(words)), (3, " ".join(words))]
    got = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 3), (3, 3), (3, 3), (8, 3), (8, 8), (9, 3)]


def test_most_texts_of_a_large_group_are_compared_with_one(spark, documents, prose, monkeypatch):
    monkeypatch.setattr("fieldwork.llm.near_duplicates.TILE_TEXTS", 20)
    words = prose(200, 5).split()
    texts = [" ".join([*words[:k], f"changed{k}", *words[k + 1:]]) for k in range(200)]
    source = documents(texts)
    rows = near_duplicate_groups(spark, source).collect()
    assert {r.component_id for r in rows} == {0}
    classes = spark.createDataFrame([(i, 196, [1]) for i in range(200)], "node long, n_shingles long, bands array<long>")
    members = near_duplicates._members(classes)
    links = spark.createDataFrame([(1, 0, i) for i in range(1, 195)], "bucket long, a long, b long")
    assert near_duplicates._first_units(members).count() == 200 + 9
    assert near_duplicates._second_units(members, links).groupBy("tile", "other").count().count() == 10  # five texts left, ten tiles
