"""Benchmark passages in documents, found by latent semantic retrieval and then checked word by word.

1. Terms are the benchmark's own words, weighted by their rarity over all texts.
2. A randomised SVD of the TF-IDF passages of all texts gives the latent space.
   Spark multiplies the passage matrix, task by task; only tables of terms by
   dimensions travel.
3. Every text is read in overlapping windows of several widths.  Windows that
   hold some of an item's telling words are compared with all items by cosine.
4. A candidate counts if the longest common subsequence covers most of the item
   and the item's closing words, where the answer stands, are there too.  Word
   changes, insertions and deletions therefore do not hide a passage.  Only
   stretches that hold enough of the item's words in any order get that far.

A large benchmark is searched in parts of bounded size, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fieldwork.llm.partial_sums import SCHEMA, partial_table, summed_table
from fieldwork.llm.text import ALPHANUMERIC, Block, blocks, find_words, hash_spans, shingles
from fieldwork.llm.tokens import ranges
from fieldwork.session import cut_lineage

#: Items times different words of a benchmark's part, which is handed to every task.
PART_CELLS = 1 << 24
#: Words of the passages that the latent space is fitted on.
PASSAGE_WORDS = 32
#: Passages that are stored and multiplied together; a cell of their table has a number of 16 bits.
TABLE_PASSAGES = 32


@dataclass(frozen=True)
class LeakRule:
    """When a stretch of text counts as a benchmark item.

    An item of fewer than ``min_words`` words is too short to recognise once it is
    changed, so it counts only where all its words stand in a row.
    """

    min_words: int = 8
    dimensions: int = 96
    cosine: float = 0.35
    common: float = 0.7
    answer_share: float = 0.25
    answer_common: float = 0.5
    telling_words: int = 3


def _word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(block, ALPHANUMERIC)
    return hash_spans(block, words.start, words.end), words.first


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one row of the table per machine word operation."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if match := places.get(word):
            both = row & match
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


@dataclass
class Benchmark:
    """The items' words, the terms they make up, and the latent space; short items apart."""

    ids: list
    items: list[np.ndarray]
    short: dict[int, list]
    terms: np.ndarray
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))
    telling: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))
    space: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    latent: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    whole: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    answer: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def term_of(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word's term, -1 for words outside the benchmark."""
        at = np.searchsorted(self.terms, hashes)
        return np.where(np.append(self.terms, np.uint64(0))[at] == hashes, at, -1)

    def widths(self) -> list[int]:
        """Window widths, doubling until one window surely holds the longest item whole."""
        out = [16]
        while out[-1] < 2 * max(map(len, self.items)):
            out.append(out[-1] * 2)
        return out


def _answer(item: np.ndarray, rule: LeakRule) -> np.ndarray:
    return item[-max(3, int(len(item) * rule.answer_share)):]


def _part(rows: list[tuple], rule: LeakRule) -> Benchmark:
    """One part of the benchmark, from (id, words) of its items."""
    long = [(i, words) for i, words in rows if len(words) >= rule.min_words]
    short: dict[int, list] = {}
    for i, words in rows:
        if len(words) < rule.min_words:
            short.setdefault(len(words), []).append((shingles(words, np.array([0, len(words)]), len(words))[1][0], i))
    items = [words for _, words in long]
    bench = Benchmark([i for i, _ in long], items, short, np.unique(np.concatenate(items)) if items else np.zeros(0, np.uint64))
    bench.whole, bench.answer = (np.zeros((len(items), len(bench.terms)), np.int32) for _ in range(2))
    for i, item in enumerate(items):
        np.add.at(bench.whole[i], bench.term_of(item), 1)
        np.add.at(bench.answer[i], bench.term_of(_answer(item, rule)), 1)
    return bench


def _read_benchmark(benchmark: DataFrame, id_column: str, text_column: str, rule: LeakRule) -> Iterator[Benchmark]:
    """The benchmark in parts; no more than one is read at a time."""
    held, words = [], 0
    rows = benchmark.select(id_column, text_column).filter(F.col(text_column).isNotNull()).orderBy(id_column, text_column)
    for item, text in rows.toLocalIterator():
        for block in blocks(pa.array([text], pa.string())):
            own = _word_hashes(block)[0]
            if held and (len(held) + 1) * (words + len(own)) > PART_CELLS:
                yield _part(held, rule)
                held, words = [], 0
            if len(own):
                held.append((item, own))
                words += len(own)
    if held:
        yield _part(held, rule)


def _chunks(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end of the text) of every ``size`` consecutive words of each text."""
    chunks = -(-np.diff(first) // size)
    return np.repeat(first[:-1], chunks) + ranges(np.zeros(len(chunks), np.int64), chunks) * size, np.repeat(first[1:], chunks)


def _passage_tables(term: np.ndarray, first: np.ndarray, terms: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(terms, cells) of every few passages that hold any term.

    They make a table of passages by the terms that stand in them; ``cells`` has each word's place in it, row by row.
    """
    inside = np.flatnonzero(term >= 0)
    passage = np.searchsorted(_chunks(first, PASSAGE_WORDS)[0], inside, side="right")
    table, row = np.divmod(np.cumsum(np.diff(passage, prepend=0) > 0) - 1, TABLE_PASSAGES)
    used, column = np.unique(table * terms + term[inside], return_inverse=True)
    tables = np.arange(table[-1] + 2 if len(table) else 1)
    start, word = np.searchsorted(used, tables * terms), np.searchsorted(table, tables)
    cell = (row * np.diff(start)[table] + column - start[table]).astype(np.uint16)
    used = (used % terms).astype(np.int32)
    for i in tables[:-1]:
        yield used[start[i]:start[i + 1]], cell[word[i]:word[i + 1]]


def _read_texts(spark: SparkSession, bench: Benchmark, docs: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """(number of texts that hold each term, and of all texts; the passage tables of all texts), from one reading."""
    terms = len(bench.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(slices, sums, own, cells) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([slices, sums, own, cells], ["slice", "sums", "terms", "cells"])

        counts = np.zeros(terms + 1)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, first = _word_hashes(block)
                term = bench.term_of(hashes)
                row = np.repeat(np.arange(block.rows), np.diff(first))[term >= 0]
                pair = np.sort(row * terms + term[term >= 0])
                pair = pair[np.diff(pair, prepend=-1) > 0]
                counts[:-1] += np.bincount(pair % terms, minlength=terms)
                counts[-1] += block.rows
                if tables := [(own.tobytes(), cells.tobytes()) for own, cells in _passage_tables(term, first, terms)]:
                    yield rows(pa.nulls(len(tables), pa.int64()), pa.nulls(len(tables), pa.binary()),
                               *(pa.array(column, pa.binary()) for column in zip(*tables)))
        part = partial_table(counts)
        yield rows(*part.columns, *[pa.nulls(part.num_rows, pa.binary())] * 2)

    read = cut_lineage(spark, docs.select("text").mapInArrow(run, f"{SCHEMA}, terms binary, cells binary"))
    counts = summed_table(read.filter("slice IS NOT NULL").select("slice", "sums"), (terms + 1,))
    return counts, read.filter("slice IS NULL").select("terms", "cells")


def _weigh_terms(bench: Benchmark, counts: np.ndarray, rule: LeakRule) -> None:
    """Inverse document frequency over all texts; an item's rarest words are its telling ones.

    They are so many that ``telling_words`` of them are left when all words that a leak may lack are among them.
    """
    bench.weight = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
    bench.telling = np.zeros(len(bench.terms), bool)
    for item in bench.items:
        own = bench.term_of(item)
        lacking = int(len(own) * (1 - rule.common) + 1e-9)
        bench.telling[own[np.argsort(-bench.weight[own], kind="stable")][:lacking + rule.telling_words]] = True


def _weighted(bench: Benchmark, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms and their TF-IDF weights, scaled to length one."""
    own, count = np.unique(term[term >= 0], return_counts=True)
    value = count * bench.weight[own]
    return own, value / max(1e-9, np.linalg.norm(value))


def _fit_space(spark: SparkSession, bench: Benchmark, passages: DataFrame, rule: LeakRule) -> None:
    """Randomised SVD: repeated products with the matrix of all passages, each one Spark job."""
    weight = bench.weight.astype(np.float32)
    own = [_weighted(bench, bench.term_of(item)) for item in bench.items]
    size = min(rule.dimensions, len(bench.terms))
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(len(bench.terms), size)))[0].astype(np.float32)
    for _ in range(3):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            basis, total = shared.value * weight[:, None], np.zeros(shared.value.shape, np.float32)
            for batch in batches:
                for terms, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    own, cell = np.frombuffer(terms, np.int32), np.frombuffer(cells, np.uint16)
                    rows = int(cell[-1]) // len(own) + 1
                    table = np.bincount(cell, minlength=rows * len(own)).astype(np.float32).reshape(rows, -1)
                    square = (table * table) @ (weight[own] ** 2)  # a passage's weights have length one
                    total[own] += table.T @ (table @ basis[own] / square[:, None])
            yield partial_table(total * weight[:, None])

        product = summed_table(passages.mapInArrow(multiply, SCHEMA), basis.shape)
        # The items themselves belong to the space; together they weigh as much as all texts.
        items = np.zeros(basis.shape)
        for term, value in own:
            items[term] += np.outer(value, value @ basis[term])
        product = product / max(1e-9, np.linalg.norm(product)) + items / max(1e-9, np.linalg.norm(items))
        basis = np.linalg.qr(product)[0].astype(np.float32)
        shared.unpersist()
    bench.space = (basis * bench.weight[:, None]).astype(np.float32)
    latent = np.array([value @ basis[term] for term, value in own])
    bench.latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _chunk_sums(bench: Benchmark, term: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Sums of the latent vectors of every ``size`` consecutive words of each text."""
    start, end = _chunks(first, size)
    space = np.vstack([bench.space, np.zeros((1, bench.space.shape[1]), np.float32)])  # other words add nothing
    term, out = np.append(term, -1), np.zeros((len(start), space.shape[1]), np.float32)
    for k in range(size):
        out += space[term[np.where(start + k < end, start + k, -1)]]
    return out


def _candidates(bench: Benchmark, term: np.ndarray, first: np.ndarray, rule: LeakRule):
    """(row, item, start, end) of windows close to an item in the latent space; words count from the block's start.

    A window is two neighbouring chunks of words, and so is a chunk of the next width.
    """
    told = np.append(0, np.cumsum((term >= 0) & bench.telling[term]))
    words = np.diff(first)
    sums = _chunk_sums(bench, term, first, bench.widths()[0] // 2)

    def joined(row: np.ndarray, number: np.ndarray) -> np.ndarray:
        at = (np.cumsum(chunks) - chunks)[row] + number
        out = sums[at]
        more = number + 1 < chunks[row]
        out[more] += sums[at[more] + 1]
        return out

    for width in bench.widths():
        stride = width // 2
        chunks = -(-words // stride)
        steps = np.minimum(chunks, np.maximum(1, chunks - 1))
        row, step = np.repeat(np.arange(len(steps)), steps), ranges(np.zeros(len(steps), np.int64), steps)
        start = first[:-1][row] + step * stride
        end = np.minimum(start + width, first[1:][row])
        some = np.flatnonzero(told[end] - told[start] >= rule.telling_words)
        for part in np.array_split(some, len(some) * len(bench.items) // 1_000_000 + 1):
            vector = joined(row[part], step[part])
            vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
            which, item = np.nonzero(vector @ bench.latent.T >= rule.cosine)
            yield row[part][which], item, start[part][which], end[part][which]
        wider = -(-words // width)
        sums = joined(np.repeat(np.arange(len(wider)), wider), 2 * ranges(np.zeros(len(wider), np.int64), wider))


def _promising(bench: Benchmark, term: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray, rule: LeakRule) -> np.ndarray:
    """Which stretches hold enough of the item's words, wherever they stand; no subsequence is longer than that."""
    inside = np.flatnonzero(term >= 0)
    own = term[inside]
    order = np.argsort(own, kind="stable")
    before = np.full(len(own), -1)
    before[order[1:]] = np.where(own[order[1:]] == own[order[:-1]], order[:-1], -1)
    a, b = np.searchsorted(inside, start), np.searchsorted(inside, end)
    out = np.zeros(len(item), bool)
    for part in np.array_split(np.arange(len(item)), int((b - a).sum()) // 1_000_000 + 1):
        at, which = ranges(a[part], (b - a)[part]), np.repeat(part, (b - a)[part])
        fresh = before[at] < a[which]  # each word counts once in a stretch
        at, which = at[fresh], which[fresh]
        found = [np.bincount(which - part[0], table[item[which], own[at]], len(part)) for table in (bench.whole, bench.answer)] \
            if len(part) else [np.zeros(0)] * 2
        size, answer = bench.whole.sum(axis=1)[item[part]], bench.answer.sum(axis=1)[item[part]]
        out[part] = (found[0] / size >= rule.common) & (found[1] >= rule.answer_common * answer)
    return out


def _short_leaks(bench: Benchmark, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
    """(row, item id, 1.0, first word, last word) where a short item stands word by word, once for each text."""
    for length, items in bench.short.items():
        row, run = shingles(hashes, first, length)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        for key, item in items:
            at = np.flatnonzero(run == key)
            for i in at[np.diff(row[at], prepend=-1) > 0].tolist():
                yield int(row[i]), item, 1.0, int(place[i]), int(place[i]) + length - 1


def _leaks(bench: Benchmark, block: Block, rule: LeakRule) -> Iterator[tuple]:
    """(row, item id, similarity, first word, last word) of the items that the block's texts hold."""
    hashes, first = _word_hashes(block)
    yield from _short_leaks(bench, hashes, first)
    if not bench.items:
        return
    term, length = bench.term_of(hashes), np.array([len(item) for item in bench.items])
    best: dict[tuple[int, int], tuple] = {}
    for row, item, start, end in _candidates(bench, term, first, rule):
        start, end = np.maximum(first[row], start - length[item]), np.minimum(first[row + 1], end + length[item])
        good = _promising(bench, term, item, start, end, rule)
        for r, i, a, b in zip(*(x[good].tolist() for x in (row, item, start, end))):
            if best.get((r, i), (0,))[0] == 1:
                continue
            words, text, answer = bench.items[i], hashes[a:b], _answer(bench.items[i], rule)
            share = common_words(words, text) / len(words)
            if share >= rule.common and common_words(answer, text) >= rule.answer_common * len(answer):
                best[r, i] = max(best.get((r, i), (0,)), (share, a - int(first[r]), b - 1 - int(first[r])))
    yield from ((row, bench.ids[i], *found) for (row, i), found in sorted(best.items()))


def _prepared(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, rule: LeakRule, item_column: str,
              item_text_column: str) -> Iterator[Broadcast]:
    """Each part of the benchmark with the latent space of ``docs`` (doc_id, text), ready for every task."""
    for bench in _read_benchmark(benchmark, item_column, item_text_column, rule):
        if bench.items:
            counts, passages = _read_texts(spark, bench, docs)
            _weigh_terms(bench, counts, rule)
            _fit_space(spark, bench, passages, rule)
        yield spark.sparkContext.broadcast(bench)


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule(),
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, first_word, last_word): every benchmark item that a document holds.

    ``similarity`` is the share of the item's words found in order, between the
    two word positions (from 0).  Documents without a leak have no row, as have
    null and empty texts.  Equal items are reported each by its own id.  Items
    without words are left out.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = benchmark.schema[item_column].dataType
    schema = f"doc_id long, item_id {kind.simpleString()}, similarity double, first_word long, last_word long"

    def searched(shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(1)):
                    if found := list(_leaks(shared.value, block, rule)):
                        row, item, *columns = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([block.first + r for r in row])), pa.array(item, to_arrow_type(kind)),
                             *(pa.array(c) for c in columns)],
                            ["doc_id", "item_id", "similarity", "first_word", "last_word"])
        return docs.mapInArrow(run, schema)

    parts = [searched(part) for part in _prepared(spark, docs, benchmark, rule, item_column, item_text_column)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule(),
                  id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, each judged as it is read."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def clean(shared: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def judge(column: pa.Array) -> pa.Array:
            out = np.ones(len(column), bool)
            for block in blocks(column):
                out[[block.first + row for row, *_ in _leaks(shared.value, block, rule)]] = False
            return pa.array(out)
        return judge(F.col(text_column))

    for part in _prepared(spark, texts, benchmark, rule, item_column, item_text_column):
        docs = docs.filter(clean(part))
    return docs
