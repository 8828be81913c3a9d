"""Token ids of Arrow text columns, encoding each distinct stretch of text once.

A byte-level BPE splits text before a single space that stands between two
visible characters, whatever surrounds it.  Texts are cut there, the stretches
are looked up by hash in a table that each worker keeps, and only unseen
ones are encoded, joined into one string.  They go through ``tiktoken``, which
merges the same vocabulary several times faster than ``tokenizers``.  Texts with
white space outside ASCII go through ``tokenizers`` whole, since the rule does
not hold beside it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fieldwork.llm.text import VISIBLE, Block, blocks, hash_spans

#: How this family of byte-level vocabularies splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: First UTF-8 bytes of white space outside ASCII.
ODD_SPACE_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Stretches a worker remembers before it starts afresh.
REMEMBERED = 1 << 21


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


def _odd_space_rows(block: Block) -> np.ndarray:
    """Rows holding white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000-200A, U+2028/9, U+202F, U+205F, U+3000."""
    d = np.append(block.data, np.zeros(2, np.uint8))
    at = np.flatnonzero(ODD_SPACE_LEAD[block.data])
    a, b, c = d[at], d[at + 1], d[at + 2]
    odd = ((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) \
        | ((a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))) \
        | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    return np.unique(np.searchsorted(block.bounds, at[odd], side="right") - 1)


def _byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class StretchEncoder:
    """Token ids of whole texts by a ``tokenizers`` byte-level BPE file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if made != sorted(made):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)  # one character stands for one byte
        byte = _byte_characters()
        self.merger = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, special_tokens=special,
            mergeable_ranks={bytes(byte[c] for c in t): i for t, i in vocabulary.items() if t not in special})
        self.forget()

    def forget(self) -> None:
        self.keys, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, text: str) -> np.ndarray:
        return np.array(self.merger.encode(text, allowed_special="all"), np.uint32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode unseen stretches: those led by a space in one string, the others one by one."""
        spaced = data[start] == 0x20
        order = np.append(np.flatnonzero(spaced), np.flatnonzero(~spaced))
        keys, start, end = keys[order], start[order], end[order]
        n = int(spaced.sum())
        parts = [self._merge(data[ranges(start[:n], (end - start)[:n])].tobytes().decode()),
                 *(self._merge(data[a:b].tobytes().decode()) for a, b in zip(start[n:], end[n:]))]
        cuts = np.searchsorted(np.cumsum(self.token_bytes[parts[0]]), np.cumsum((end - start)[:n]), side="left") + 1
        length = np.append(np.diff(np.append(0, cuts)), [len(p) for p in parts[1:]]).astype(np.int64)
        new = np.concatenate(parts)
        if self.used + len(new) > len(self.ids):
            self.ids = np.append(self.ids[:self.used], np.zeros(self.used + len(new) + (1 << 20), np.uint32))
        self.ids[self.used:self.used + len(new)] = new
        at = self.used + np.cumsum(length) - length
        self.used += len(new)
        order = np.argsort(keys)
        to = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, to, keys[order])
        self.start, self.length = np.insert(self.start, to, at[order]), np.insert(self.length, to, length[order])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, and where each text's ids begin (one more for the end)."""
        data, bounds = block.data, block.bounds
        visible = VISIBLE[data]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & visible[:-2] & visible[2:]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(cut)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        end = np.append(start[1:], len(data))
        keys, first, inverse = np.unique(hash_spans(block, start, end, fold_case=False), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        unseen = np.append(self.keys, np.uint64(0))[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if unseen.any():
            self._learn(data, keys[unseen], start[first[unseen]], end[first[unseen]])
            at = np.searchsorted(self.keys, keys)
        at = at[inverse]
        length = self.length[at]
        ids = self.ids[ranges(self.start[at], length)]
        begins = np.append(0, np.cumsum(length))[np.searchsorted(start, bounds)]
        if len(odd := _odd_space_rows(block)):
            parts = np.split(ids, begins[1:-1])
            raw = data.tobytes()
            for i, whole in zip(odd, self._encode([raw[bounds[i]:bounds[i + 1]].decode() for i in odd])):
                parts[i] = whole
            ids, begins = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, begins


_encoders: dict[str, StretchEncoder] = {}


def encoded_blocks(column: pa.Array, path: str) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """(block, ids, begins) for the whole column; the encoder stays with the worker."""
    if path not in _encoders:
        _encoders[path] = StretchEncoder(path)
    for block in blocks(column):
        yield block, *_encoders[path].encode(block)
