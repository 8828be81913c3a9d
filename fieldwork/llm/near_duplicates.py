"""Near-duplicate documents: hash minima, banding, verification and components.

1. Every text becomes its set of distinct word shingles and a signature: the
   minima of many universal hash functions over the set.  Texts with equal sets
   form a class, represented by its smallest id, so thousands of exact copies
   cost one row from here on.
2. Bands of the signature are buckets.  Buckets with the same members are
   compared once.  A bucket is cut into tiles of bounded size, which are the
   units of work, so no task holds an unbounded bucket.
3. Within a unit, signatures rule out pairs that are clearly apart and the full
   sets decide the rest exactly.  A unit returns a spanning forest of its links,
   never its pairs.
4. A large bucket is first compared tile by tile, each tile together with the
   bucket's first text.  Texts that this links to the first one share its component
   already; only the others are compared with all tiles.
5. Links are joined into components by large-star and small-star passes.

With 24 bands of 5 minima, a pair at similarity 0.80 shares a bucket with
probability 0.9999.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.components import connected_components
from fieldwork.llm.rows import with_hint
from fieldwork.llm.text import BASE, Block, blocks, mix, shingle_sets
from fieldwork.session import cut_lineage

#: Shingles that a tile of a bucket may hold together, and texts: two tiles are compared in one matrix.
TILE_SHINGLES = 1 << 18
TILE_TEXTS = 1 << 11
#: Columns of the membership matrix held at once while intersections are counted.
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class NearDuplicateRule:
    """Documents are linked when their shingle sets reach ``percent`` / 100 in Jaccard similarity."""

    percent: int = 80
    width: int = 5
    bands: int = 24
    rows: int = 5
    seed: int = 7

    def hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        draw = np.random.default_rng(self.seed).integers(0, 1 << 63, (2, self.bands * self.rows), dtype=np.uint64)
        return draw[0] * np.uint64(2) + np.uint64(1), draw[1]

    @property
    def signature_cutoff(self) -> float:
        """Agreement five standard deviations below the threshold."""
        s = self.percent / 100
        return s - 5 * (s * (1 - s) / (self.bands * self.rows)) ** 0.5


def _sets_and_signatures(block: Block, rule: NearDuplicateRule):
    """(row, start of its set, all sets, signatures) of the block's texts that have words."""
    row, items = shingle_sets(block, rule.width)
    start = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    signature = np.empty((len(start), rule.bands * rule.rows), np.uint32)
    if len(start):
        spread = mix(items)
        for k, (a, b) in enumerate(zip(*rule.hash_functions())):
            signature[:, k] = np.minimum.reduceat((spread * a + b) >> np.uint64(32), start)
    return row[start], start, items, signature


def _sign(rule: NearDuplicateRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                row, start, items, signature = _sets_and_signatures(block, rule)
                size = np.zeros(block.rows, np.int64)
                keys = np.zeros((2, block.rows), np.uint64)
                bands = np.zeros((block.rows, rule.bands), np.uint64)
                if len(row):
                    size[row] = np.diff(np.append(start, len(items)))
                    for k in range(2):
                        keys[k, row] = np.add.reduceat(mix(items + np.uint64(k + 1)), start)
                    parts = signature.reshape(len(row), rule.bands, rule.rows).astype(np.uint64)
                    key = np.broadcast_to(np.arange(rule.bands, dtype=np.uint64), parts.shape[:2])
                    for k in range(rule.rows):
                        key = mix(key * BASE + parts[:, :, k])
                    bands[row] = key
                offsets = np.arange(block.rows + 1, dtype=np.int32) * rule.bands
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(block.first, block.rows) for k in range(2)), pa.array(size),
                     pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))],
                    ["doc_id", "text_key", "n_shingles", "key_a", "key_b", "bands"])
    return run


def _node_sets(rule: NearDuplicateRule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                row, start, items, signature = _sets_and_signatures(block, rule)
                ends = np.append(start, len(items))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows).take(pa.array(row)),
                     pa.array([items[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                     pa.array([s.tobytes() for s in signature], pa.binary())], ["node", "items", "signature"])
    return run


def _linked(sets: list[np.ndarray], signatures: np.ndarray, rule: NearDuplicateRule) -> np.ndarray:
    """Boolean matrix of the pairs whose full sets reach the threshold."""
    n = len(sets)
    near = np.zeros((n, n), bool)
    for i in range(n - 1):
        near[i, i + 1:] = (signatures[i + 1:] == signatures[i]).mean(axis=1) >= rule.signature_cutoff
    keep = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
    if not len(keep):
        return near
    size = np.array([len(sets[i]) for i in keep])
    owner = np.repeat(np.arange(len(keep)), size)
    values, column = np.unique(np.concatenate([sets[i] for i in keep]), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(keep), len(keep)), np.float64)
    step = max(1, MATRIX_CELLS // len(keep))
    for low in range(0, len(values), step):
        a, b = np.searchsorted(column, [low, low + step])
        present = np.zeros((len(keep), min(step, len(values) - low)), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    together = size[:, None] + size[None, :] - common
    near[np.ix_(keep, keep)] &= 100 * common >= rule.percent * together
    return near


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """(first member, other member) of each group that the upper-triangular matrix links."""
    root = list(range(len(near)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in zip(*np.nonzero(near)):
        a, b = find(i), find(j)
        root[max(a, b)] = min(a, b)
    return [(find(i), i) for i in range(len(root)) if find(i) != i]


def _link_units(rule: NearDuplicateRule):
    """Links within each unit, by its bucket; a partition's rows come sorted by unit and node."""
    def units(batches):
        held: list = []
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if held and row[:3] != held[0][:3]:
                    yield held
                    held = []
                held.append(row)
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            nodes = [r[3] for r in unit]
            packed = [r[4] for r in unit]
            near = _linked([np.frombuffer(p["items"], np.uint64) for p in packed],
                           np.array([np.frombuffer(p["signature"], np.uint32) for p in packed]), rule)
            if edges := _forest(near):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([unit[0][0]] * len(edges), pa.int64()), pa.array([nodes[i] for i, _ in edges], pa.int64()),
                     pa.array([nodes[j] for _, j in edges], pa.int64())], ["bucket", "a", "b"])
    return run


UNIT = ["bucket", "tile", "other"]


def _tiles(shingles: str, texts: str) -> Column:
    """How many tiles hold so many shingles and texts."""
    return F.ceil(F.greatest(F.col(shingles) / TILE_SHINGLES, F.col(texts) / TILE_TEXTS)).cast("int")


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _members(classes: DataFrame) -> DataFrame:
    """(bucket, tiles, leader, node, n_shingles, tile) of texts that share a bucket with others; equal buckets once."""
    members = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.min("node").alias("leader"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).filter("members > 1")
    buckets = buckets.groupBy("who", "members", "leader").agg(
        F.min("bucket").alias("bucket"), F.first("shingles").alias("shingles")).select(
        "bucket", "leader", _tiles("shingles", "members").alias("tiles"))
    return members.join(buckets, "bucket").withColumn("tile", F.pmod(F.xxhash64("node", "bucket"), "tiles").cast("int"))


def _first_units(members: DataFrame) -> DataFrame:
    """Every tile together with its bucket's first text."""
    leaders = members.filter("tiles > 1 AND node = leader").withColumn("elsewhere", _each("tiles")).filter("elsewhere <> tile")
    return members.select("bucket", "tile", "node").unionByName(leaders.select("bucket", F.col("elsewhere").alias("tile"), "node")) \
        .withColumn("other", F.lit(0))


def _second_units(members: DataFrame, links: DataFrame) -> DataFrame:
    """Texts of large buckets that are not yet linked to the first one, against every tile."""
    large = members.filter("tiles > 1")
    linked = links.select("bucket", F.col("a").alias("leader"), F.col("b").alias("node"))
    rest = large.filter("node <> leader").join(linked, ["bucket", "leader", "node"], "left_anti")
    parts = rest.groupBy("bucket").agg(F.sum("n_shingles").alias("shingles"), F.count("*").alias("texts")).select(
        "bucket", _tiles("shingles", "texts").alias("parts"))
    own = rest.join(parts, "bucket").select(
        "bucket", _each("tiles").alias("tile"), F.pmod(F.xxhash64("bucket", "node"), "parts").cast("int").alias("other"), "node")
    every = large.join(parts, "bucket").select("bucket", "tile", _each("parts").alias("other"), "node")
    return own.unionByName(every).distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule(),
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; ``kept`` marks rows that bear their group's smallest id.  Texts with
    fewer words than a shingle count as one shingle.  Texts without words and null
    texts have no shingles and stand alone.  Rows that repeat an id are judged
    each by its own text.  Other columns are not read.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                         F.col(text_column).alias("text"))
    signed = cut_lineage(spark, source.mapInArrow(
        _sign(rule), "doc_id long, text_key long, n_shingles long, key_a long, key_b long, bands array<long>"))
    same_set = ["key_a", "key_b", "n_shingles"]
    classes = signed.filter("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("bands").alias("bands"))
    classes = cut_lineage(spark, classes.select(*same_set, "first_id", "row.*", "bands").withColumn("node", F.monotonically_increasing_id()))
    members = cut_lineage(spark, _members(classes))

    def compared(units: DataFrame) -> DataFrame:
        """(bucket, a, b): links within the units, whose texts are fetched and read once more."""
        wanted = classes.join(units.select("node").distinct(), "node", "left_semi").select(
            "node", "text_key", F.col("doc_id").alias("row_id"))
        wanted = cut_lineage(spark, wanted)
        named = with_hint(spark, source, wanted, "text_key").filter("_maybe").join(wanted, "text_key") \
            .filter(F.col("doc_id").eqNullSafe(F.col("row_id"))).select("node", "text")
        sets = named.mapInArrow(_node_sets(rule), "node long, items binary, signature binary").dropDuplicates(["node"])
        work = units.join(sets, "node").select(*UNIT, "node", F.struct("items", "signature").alias("payload"))
        return cut_lineage(spark, work.repartition(*UNIT).sortWithinPartitions(*UNIT, "node").mapInArrow(
            _link_units(rule), "bucket long, a long, b long"))

    links = compared(_first_units(members))
    more = cut_lineage(spark, _second_units(members, links))
    if not more.isEmpty():
        links = links.unionByName(compared(more))
    groups = connected_components(spark, links.select("a", "b"))
    first_ids = groups.join(classes.select("node", "first_id"), "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(groups.join(first_ids, "component"), "node", "left").select(
        *same_set, F.coalesce("component_id", "first_id").alias("component_id"))
    return signed.select("doc_id", *same_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
