"""Best-fit packing of token pieces into sequences of fixed capacity.

The plan is made over the histogram of piece lengths, which has no more entries
than the capacity, however many documents there are.  Best fit over counts
yields runs: "the next n pieces of this length go to n consecutive sequences, at
this offset".  Each piece then takes its slot by its rank among the pieces of
its length.  Ranks are counted in cells of bounded size, so a length that a
third of all pieces share is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.tokens import encoded_blocks
from fieldwork.session import cut_lineage

#: Pieces of one length that are ranked together.
CELL_PIECES = 10_000


class Run(NamedTuple):
    """Pieces ``rank`` to ``rank + count - 1`` of a length, one per sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over counts: longest first, each into the fullest sequence that still has room."""
    runs: list[Run] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # space left -> (first sequence, how many)
    spaces: list[int] = []
    opened = 0

    def put_back(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in open_runs:
                insort(spaces, space)
            open_runs.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {capacity}")
        rank, total = 0, histogram[length]
        while rank < total:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = open_runs[space].pop()
                if not open_runs[space]:
                    del open_runs[space], spaces[at]
            else:
                space, first, count = capacity, opened, -((rank - total) // (capacity // length))
                opened += count
            taken = min(count, total - rank)
            runs.append(Run(length, rank, taken, first, capacity - space))
            put_back(space - length, first, taken)
            put_back(space, first + taken, count - taken)
            rank += taken
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, ids) of every row: its token ids, closed by ``end_id``, cut to the capacity.

    ``ids`` holds little-endian unsigned 32-bit ids.  Of a longer document, all
    pieces but the first are full.  A null or empty text is the end id alone.
    ``tokenizer`` is a byte-level BPE file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, begins in encoded_blocks(batch.column(1), tokenizer):
                row, piece, start, packed = [], [], [], []
                for i in range(block.rows):
                    own = np.append(ids[begins[i]:begins[i + 1]], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        row.append(block.first + i)
                        piece.append(k)
                        start.append(a)
                        packed.append(own[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "piece", "start", "ids"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, ids binary")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and gapless ``offset``.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns
    pass through.  Repeated rows each get a slot of their own.  An empty table
    stays empty.
    """
    pieces = cut_lineage(spark, pieces.withColumn("_order", F.xxhash64("doc_id", "piece")))
    histogram = pieces.groupBy("length").agg(F.count("*").alias("_pieces"))
    counts = {int(r["length"]): r["_pieces"] for r in histogram.collect()}  # at most ``capacity`` rows
    runs = sorted(plan_best_fit(counts, capacity))
    # Lengths and ranks make one sorted key: a run holds the keys from its own on.
    stride = max(counts.values(), default=0) + 1
    keys = np.array([r.length * stride + r.rank for r in runs], np.int64)
    firsts, ranks, offsets = (np.array([getattr(r, k) for r in runs], np.int64) for k in ("sequence", "rank", "offset"))

    cells = histogram.select("length", F.ceil(F.col("_pieces") / CELL_PIECES).alias("_cells"))
    placed = pieces.join(F.broadcast(cells), "length").withColumn("_cell", F.pmod("_order", "_cells")).drop("_cells")
    before = placed.groupBy("length", "_cell").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_cell")) - F.col("_n")).drop("_n")
    within = F.row_number().over(Window.partitionBy("length", "_cell").orderBy("_order", "doc_id", "piece"))
    ranked = placed.withColumn("_within", within - 1).join(before, ["length", "_cell"]).withColumn(
        "_key", F.col("length") * stride + F.col("_before") + F.col("_within"))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def slot(key):
        import pandas as pd

        at = np.searchsorted(keys, key.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": firsts[at] + key.to_numpy() % stride - ranks[at], "offset": offsets[at]})

    kept = [c for c in pieces.columns if c != "_order"]
    return ranked.withColumn("_slot", slot("_key")).select(*kept, "_slot.sequence_id", "_slot.offset")
