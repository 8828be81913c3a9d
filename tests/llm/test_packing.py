import os
import random
from collections import defaultdict

import numpy as np

from fieldwork.llm.packing import pack, plan_best_fit, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_equal_direct_encoding(spark, documents, prose):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", " ", "  two   spaces \n\n", "don't we'll 12 $$$", "a\u00a0b \u3000 c\u2003d", "é è “q” 日本 語",
             "<|endoftext|> b<|endoftext|>", "tail ", prose(5000, 1), *(prose(40, s) for s in range(20))]
    pieces = defaultdict(list)
    for r in token_pieces(documents(texts), TOKENIZER, capacity=512).orderBy("doc_id", "piece").collect():
        assert r.start == sum(map(len, pieces[r.doc_id])) and r.piece == len(pieces[r.doc_id])
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in enumerate(texts):
        assert sum(pieces[i], []) == direct.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(p) == 512 for p in pieces[i][1:])


def test_plan_equals_best_fit_of_single_pieces():
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 200))]
        room = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in room if r >= length]
            space = min(fits) if fits else 50
            if fits:
                room.remove(space)
            room.append(space - length)
        runs = plan_best_fit({n: lengths.count(n) for n in lengths}, 50)
        assert sum(r.count for r in runs) == len(lengths)
        assert 1 + max(r.sequence + r.count - 1 for r in runs) == len(room)


def test_sequences_are_gapless_and_within_capacity(spark, monkeypatch):
    monkeypatch.setattr("fieldwork.llm.packing.CELL_PIECES", 7)
    rows = [(i, 0, 64 if i % 3 == 0 else 1 + i % 63, "x") for i in range(500)] + [(3, 0, 64, "x")] * 4
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset_note string")
    sequences = defaultdict(list)
    for r in pack(spark, pieces, 64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == len(rows)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert pack(spark, pieces.limit(0), 64).count() == 0
