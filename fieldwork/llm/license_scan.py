"""Licence notices in texts, found with a generalised suffix automaton.

The automaton holds every run of words of all templates at once.  A text streams
through it word by word; the state tells how long a run of licence words ends
there, and which templates hold that run.  Long runs of one template that follow
each other closely are chained into a span, and the template is reported when its
spans cover enough of it.  Where templates share their wording, the name and version
in the text decide, and of those left the one covered best is reported.  Short
phrases are reported wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.text import ALPHANUMERIC, Block, blocks, find_words, hash_spans

#: Label, work, name and version of the GNU licences; many files call version 2 of the library licence "lesser".
GNU = (
    ("agpl-3.0", "program", "affero general public license", "3"),
    ("gpl-2.0", "program", "general public license", "2"),
    ("gpl-3.0", "program", "general public license", "3"),
    ("lgpl-2.0", "library", "library general public license", "2"),
    ("lgpl-2.0", "library", "lesser general public license", "2"),
    ("lgpl-2.1", "library", "lesser general public license", "2 1"),
    ("lgpl-3.0", "program", "lesser general public license", "3"),
)
#: Notices as they appear in files, in lower case and without punctuation; a label can have several.
TEMPLATES = {
    **{label: tuple(text for own, work, name, version in GNU if own == label for text in (
        f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {name} "
        f"as published by the free software foundation either version {version} of the license",
        f"this work is licensed under the gnu {name} version {version}")) for label, *_ in GNU},
    "apache-2.0": "licensed under the apache license version 2 0 the license you may not use this file except in "
                  "compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
    "mit-notice": "released under the mit license",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
#: What a notice must say to bear a label: one wording of each group.
DECISIVE = {label: (tuple(f"{word} {name}" for own, _, name, _ in GNU if own == label for word in ("gnu", "the")),
                    (f"version {version}", f"v{version}", f"v {version}")) for label, _, _, version in GNU}
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class ScanRule:
    """Runs of at least ``min_run`` words count; runs at most ``max_gap`` words apart are chained;
    a template is reported when its chain covers ``coverage`` of its words or ``long_run`` words.
    Decisive words may follow up to ``after`` words behind the chain."""

    min_run: int = 4
    max_gap: int = 12
    coverage: float = 0.8
    long_run: int = 8
    after: int = 4


def _joined(words: list[int]) -> str:
    """Word numbers as a text in which a run of whole words can be sought."""
    return f" {' '.join(map(str, words))} "


class LicenseAutomaton:
    """Suffix automaton over word numbers; every state knows its templates and the phrases that end in it."""

    def __init__(self, templates: Mapping[str, str | tuple[str, ...]], phrases: Mapping[str, str],
                 decisive: Mapping[str, tuple[tuple[str, ...], ...]]):
        notices = [(name, text) for name, own in templates.items() for text in ((own,) if isinstance(own, str) else own)]
        self.names, self.labels = [name for name, _ in notices], list(phrases.values())
        wordings = sorted({w for groups in decisive.values() for group in groups for w in group})
        texts = [*(text for _, text in notices), *phrases, *wordings]
        (block,) = blocks(pa.array(["\n".join(texts)]))
        words = find_words(block, ALPHANUMERIC)
        hashes = hash_spans(block, words.start, words.end)
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes).tolist()
        line = np.searchsorted(np.flatnonzero(block.data == 0x0A), words.start)
        sequences = [[w for w, at in zip(numbers, line) if at == i] for i in range(len(texts))]
        numbered = {w: _joined(s) for w, s in zip(wordings, sequences[len(texts) - len(wordings):])}
        self.decisive = {name: [[numbered[w] for w in group] for group in groups] for name, groups in decisive.items()}
        sequences = sequences[:len(texts) - len(wordings)]
        if min(map(len, sequences)) < 2:
            raise ValueError("templates and phrases need two words or more")
        self.sizes = [len(s) for s in sequences]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.holders = [0] * len(self.next)
        self.ends: list[tuple[int, ...]] = [()] * len(self.next)
        for i, sequence in enumerate(sequences):
            state = 0
            for word in sequence:
                state = self.next[state][word]
                above = state
                while above > 0 and not self.holders[above] >> i & 1:
                    self.holders[above] |= 1 << i
                    above = self.link[above]
            if i >= len(notices):
                self.ends[state] += (i - len(notices),)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[state] += self.ends[self.link[state]]
        self.pairs = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        for sequence in sequences:
            self.pairs[sequence[:-1], sequence[1:]] = True

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter runs that also end elsewhere."""
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if (target := self.next[last].get(word)) is not None:  # another template went this way
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """(state, length of the longest known run) at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if (target := self.next[state].get(word)) is not None:
                state, length = target, length + 1
            yield state, length

    def scan(self, words: np.ndarray, rule: ScanRule) -> tuple[list[tuple], list[tuple]]:
        """(template, first word, last word, covered share) spans and (phrase, first word) places of one text."""
        runs: list[tuple[int, int, int]] = []  # templates, start, end
        places = []
        good = np.append(self.pairs[words[:-1], words[1:]], False) if len(words) else np.zeros(0, bool)
        step = np.diff(np.append(0, good).astype(np.int8))
        for a, b in zip(np.flatnonzero(step == 1).tolist(), np.flatnonzero(step == -1).tolist()):
            held = (0, 0, 0)
            for at, (state, length) in enumerate(self.statistics(words[a:b + 1].tolist()), a):
                places += [(p, at - self.sizes[len(self.names) + p] + 1) for p in self.ends[state]
                           if self.sizes[len(self.names) + p] <= length]
                if length <= held[2] - held[1] and held[2] - held[1] >= rule.min_run:
                    runs.append(held)
                held = (self.holders[state], at - length + 1, at + 1)
            if held[2] - held[1] >= rule.min_run:
                runs.append(held)
        return self._best(self._chain(runs, words, rule), rule), places

    def _chain(self, runs: list[tuple[int, int, int]], words: np.ndarray, rule: ScanRule) -> list[tuple]:
        """(template, covered share, covered runs) of all chains that are long enough and hold the decisive words."""
        found = []
        for i, name in enumerate(self.names):
            chain: list[tuple[int, int]] = []
            covered = 0
            for holders, start, end in [*runs, (1 << i, 1 << 62, 1 << 62)]:
                if not holders >> i & 1:
                    continue
                if chain and start - chain[-1][1] > rule.max_gap:
                    share = min(1.0, covered / self.sizes[i])
                    if (share >= rule.coverage or covered >= rule.long_run) and self._decided(
                            name, words[chain[0][0]:chain[-1][1] + rule.after]):
                        found.append((name, share, chain))
                    chain, covered = [], 0
                start = max(start, chain[-1][1]) if chain else start
                chain.append((start, end))
                covered += end - start
        return found

    def _decided(self, name: str, words: np.ndarray) -> bool:
        groups = self.decisive.get(name)
        if not groups:
            return True
        text = _joined(words.tolist())
        return all(any(wording in text for wording in group) for group in groups)

    @staticmethod
    def _best(found: list[tuple], rule: ScanRule) -> list[tuple]:
        """Spans without those whose words a better covered template explains."""
        spans = []
        claimed: dict[int, float] = {}
        for name, share, chain in sorted(found, key=lambda f: -f[1]):
            own = [at for start, end in chain for at in range(start, end)]
            if sum(claimed.get(at, 0) > share for at in own) < rule.min_run:
                spans.append((name, chain[0][0], chain[-1][1] - 1, share))
                for at in own:
                    claimed.setdefault(at, share)
        return sorted(spans, key=lambda span: (span[0], span[1]))


def scan_licenses(spark: SparkSession, docs: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, rule: ScanRule = ScanRule(), id_column: str = "doc_id",
                  text_column: str = "text", decisive: Mapping[str, tuple[tuple[str, ...], ...]] = DECISIVE) -> DataFrame:
    """(doc_id, n_words, spans, phrases) of every row.

    Words are runs of letters, digits and characters outside ASCII, compared in
    lower case; positions count words from 0.  ``spans`` are templates with the
    share of their words found; ``phrases`` are all places of the short phrases.
    Both are empty for texts without licence words, null ones included.
    """
    shared = spark.sparkContext.broadcast(LicenseAutomaton(templates, phrases, decisive))

    def found(block: Block) -> Iterator[tuple[int, list, list]]:
        automaton = shared.value
        words = find_words(block, ALPHANUMERIC)
        hashes = hash_spans(block, words.start, words.end)
        at = np.searchsorted(automaton.vocabulary, hashes)
        number = np.where(np.append(automaton.vocabulary, np.uint64(0))[at] == hashes, at, len(automaton.vocabulary))
        for a, b in zip(words.first[:-1], words.first[1:]):
            spans, places = automaton.scan(number[a:b], rule)
            yield (int(b - a), [{"label": n, "first_word": s, "last_word": e, "share": x} for n, s, e, x in spans],
                   [{"label": automaton.labels[p], "first_word": s} for p, s in places])

    span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())]))
    place = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                counts, spans, places = zip(*found(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(counts, pa.int64()), pa.array(spans, span),
                     pa.array(places, place)], ["doc_id", "n_words", "spans", "phrases"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n_words long, spans array<struct<label string, first_word long, last_word long, share double>>, "
             "phrases array<struct<label string, first_word long>>")
