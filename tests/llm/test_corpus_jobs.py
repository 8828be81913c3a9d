"""The jobs' own columns, against plain versions on a small made-up table."""

import hashlib
import re
import zlib

import pytest

from fieldwork.llm import corpus_jobs as jobs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def corpus(spark, prose, tmp_path):
    shared = prose(12, 1)
    texts = [None, "", "\n", shared, "a\n" + shared.upper() + "\n\nb", "CC-BY and cc by", "x " * 60, prose(80, 2), prose(80, 2)]
    texts += [f"{prose(30, 50 + k)}\n{shared}" for k in range(5)] + ["Œuvre é\n" * 4, "has <M> inside\nit"]
    rows = [(3 * i, t, "en", None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3 * i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(i, [i / 7, (i * i) % 5 / 3, 1.0]) for i in range(20)] + [(99, None)], "vec_id long, embedding array<float>") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path), {i: t or "" for i, t, *_ in rows}


def test_document_lines(spark, corpus):
    root, texts = corpus
    rows = {r.doc_id: r for r in jobs.document_lines(spark, root).collect()}
    shared = texts[9].lower()
    last = max(i for i, t in texts.items() if shared in t.lower())
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if line.lower() != shared or i == last]
        assert tuple(rows[i]) == (i, len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_middle_examples(spark, corpus):
    root, texts = corpus
    rows = {r.doc_id: r for r in jobs.middle_examples(spark, root).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        assert rows[i].n == len(re.findall(r"[^\n]*\n|[^\n]+", text)) and rows[i].restored_sha256 == sha(text)
        assert (rows[i].form == "plain") == (not text or "<M>" in text) == (rows[i].output_sha256 == sha(text))


def test_whitened_embeddings(spark, corpus):
    rows = jobs.whitened_embeddings(spark, corpus[0]).collect()
    assert rows[0].__fields__ == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in range(20) for c in (1, 2)} and {r.n for r in rows} == {20}


def test_scores_mark_held_out_documents(spark, corpus):
    root, texts = corpus
    for job, parts, fold, threshold in ((jobs.document_quality, 4, 2, 0.7), (jobs.document_toxicity, 5, 0, 0.5)):
        rows = job(spark, root).collect()
        assert {r.doc_id for r in rows} == texts.keys()
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == fold)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)


def test_document_rules_and_licenses(spark, corpus):
    root, texts = corpus
    rules = {r.doc_id: r for r in jobs.document_rules(spark, root).collect()}
    licenses = {r.doc_id: r for r in jobs.document_licenses(spark, root).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = len({k + d for k, run in enumerate(runs) if runs.count(run) > 1 for d in range(3)})
        assert (rules[i].n_words, rules[i].word_chars, rules[i].n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert rules[i].base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (rules[i].base_failed and rules[i].kept)
        if "cc" in text.lower().split():
            assert (licenses[i].n_base, licenses[i].first_word, licenses[i].last_word, licenses[i].base_labels) == (2, 0, 3, "cc-by")
