from collections import defaultdict

from fieldwork.llm.sharding import document_records, shard_records, write_shards


def test_shards_are_nearly_equal_whatever_one_text_weighs(spark, documents, prose):
    texts = [None, "", "é"] + [prose(60, 0)] * 300 + [prose(10 + s % 90, s) for s in range(600)]
    shards = defaultdict(list)
    for r in shard_records(spark, document_records(documents(texts)), 8).collect():
        assert r["size"] == len((texts[r.record_id] or "").encode()) + 1
        shards[r.shard].append((r.slot, r["size"]))
    assert sum(map(len, shards.values())) == len(texts) and set(shards) == set(range(8))
    sizes = {k: sum(n for _, n in v) for k, v in shards.items()}
    mean, largest = sum(sizes.values()) / 8, max(n for v in shards.values() for _, n in v)
    assert all(abs(s - mean) <= largest for s in sizes.values())
    assert all(sorted(slot for slot, _ in v) == list(range(len(v))) for v in shards.values())


def test_empty_and_repeated_rows(spark, documents):
    assert shard_records(spark, document_records(documents([])), 4).count() == 0
    got = shard_records(spark, document_records(documents(["a"] * 6, ids=[1] * 6)), 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(2) for k in range(3)]


def test_written_shards_hold_all_documents(spark, documents, prose, tmp_path):
    docs = documents([prose(20, s) for s in range(50)])
    write_shards(docs, shard_records(spark, document_records(docs), 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.text for r in back.collect()) == sorted(r.text for r in docs.collect())
