"""Fill-in-the-middle training examples: a text cut at two line ends and put in another order.

Line ends are found eight bytes at a time.  UTF-8 is read as 64-bit words, and
arithmetic on a whole word marks its matching bytes.  A running count of the
marks leads to the word that holds the k-th line end, and at most seven steps
inside the word find its byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.text import Block, blocks

ONES = np.uint64(0x0101010101010101)
LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
HIGH_BITS = np.uint64(0x8080808080808080)
LINE_END = 10


@dataclass(frozen=True)
class MiddleRule:
    """How texts become examples.

    ``percent`` of the texts are cut; of these, ``suffix_first`` percent open
    with the suffix.  All draws follow from ``seed`` and the document's id, so a
    task run again cuts alike.
    """

    percent: int = 100
    suffix_first: int = 50
    seed: int = 7
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def draws(self, doc_id: int | None) -> tuple[int, int, int, int]:
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return tuple(int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12))


def as_words(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, filled up with zero bytes to one word more than needed."""
    return np.append(data, np.zeros(16 - len(data) % 8, np.uint8)).view("<u8")


def mark_equal(words: np.ndarray, byte: int) -> np.ndarray:
    """The highest bit of every byte that equals ``byte``."""
    other = words ^ (ONES * np.uint64(byte))
    return ~(((other & LOW_BITS) + LOW_BITS) | other | LOW_BITS)


def mark_characters(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that opens a code point."""
    return ~(words & ~(words << np.uint64(1))) & HIGH_BITS


class ByteMarks:
    """Counts and finds marked bytes of a buffer."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def count_before(self, place: np.ndarray) -> np.ndarray:
        """Marked bytes before each place."""
        word = place >> 3
        below = (np.uint64(1) << (8 * (place & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def find(self, number: np.ndarray) -> np.ndarray:
        """Place of the marked byte that has ``number`` marked bytes before it."""
        word = np.searchsorted(self.before, number, side="right") - 1
        bits, left = self.marks[word], number - self.before[word]
        for step in range(7):
            bits = np.where(left > step, bits & (bits - np.uint64(1)), bits)
        lowest = bits & (~bits + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def _cuts(block: Block, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lines, end of prefix, end of middle) of the block's texts, the ends as places in the block."""
    ends = ByteMarks(mark_equal(as_words(block.data), LINE_END))
    start, stop = block.bounds[:-1], block.bounds[1:]
    seen = ends.count_before(start)
    whole = ends.count_before(stop) - seen
    filled = stop > start
    open_end = np.zeros(block.rows, bool)
    open_end[filled] = block.data[stop[filled] - 1] != LINE_END
    lines = whole + open_end
    places = []
    for number in np.sort(draws % (lines + 1), axis=0):
        place = np.where(number == 0, start, stop)
        inner = (number > 0) & (number <= whole)
        place[inner] = ends.find(seen[inner] + number[inner] - 1) + 1
        places.append(place)
    return lines, *places


def _arrange(rule: MiddleRule):
    tokens = [t.encode() for t in (rule.prefix, rule.suffix, rule.middle)]
    opens, turns, fills = tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, block.rows)
                draws = np.array([rule.draws(i) for i in ids.to_pylist()], np.int64).T
                lines, first, second = _cuts(block, draws[:2])
                characters = ByteMarks(mark_characters(as_words(block.data)))
                at = [characters.count_before(p) for p in (block.bounds[:-1], first, second)]
                raw = block.data.tobytes()
                forms, outputs = [], []
                for a, b, c, d, cut, order in zip(block.bounds[:-1], first, second, block.bounds[1:], *draws[2:]):
                    text = raw[a:d]
                    if not text or cut % 100 >= rule.percent or any(t in text for t in tokens):
                        forms.append("plain")
                        outputs.append(text)
                    elif order % 100 < rule.suffix_first:
                        forms.append("spm")
                        outputs.append(b"".join((turns, raw[c:d], opens, raw[a:b], fills, raw[b:c])))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join((opens, raw[a:b], turns, raw[c:d], fills, raw[b:c])))
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lines), pa.array(forms), pa.array(at[1] - at[0], mask=plain),
                     pa.array(at[2] - at[1], mask=plain), pa.array(outputs, pa.string())],
                    ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(docs: DataFrame, rule: MiddleRule = MiddleRule(), id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(doc_id, n_lines, form, prefix_chars, middle_chars, output) of every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, the text itself.  Null and empty texts and texts that
    hold one of the rule's tokens stay plain, with null character counts.  Rows
    that repeat an id are cut by the same draws, as are all rows without an id.
    Other columns are not read; an empty table gives an empty result.
    """
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        _arrange(rule), "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column, rule: MiddleRule = MiddleRule()) -> Column:
    """The text that an example was made from."""
    def part(text: Column, token: str, after: bool) -> Column:
        return F.substring_index(text, token, -1 if after else 1)

    middle = part(output, rule.middle, True)
    ordered = part(output, rule.middle, False)
    suffix_last = F.concat(part(part(ordered, rule.suffix, False), rule.prefix, True), middle, part(ordered, rule.suffix, True))
    prefix_last = F.concat(part(ordered, rule.prefix, True), middle,
                           part(part(ordered, rule.prefix, False), rule.suffix, True))
    return F.when(form == "psm", suffix_last).when(form == "spm", prefix_last).otherwise(output)
