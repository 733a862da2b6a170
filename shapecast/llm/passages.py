"""Removal of word passages that an earlier document already has, by difference-cover anchors.

Two equal runs of thirteen words may start at any word of their documents. The set
{0, 1, 3} covers every difference modulo 7, so the runs share a seven-word anchor that
starts at a covered position in both. Only those anchors, three in seven positions,
are looked up corpus-wide; an anchor that several documents have is extended: the
thirteen-word runs around it are looked up themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shapecast.llm.exchange import Exchange, answers_for, exchange, from_planes, hashes_in, questions, resolve, slices
from shapecast.llm.texts import Words, prefix_sums, runs_within, span_hashes, words_of

PERIOD, COVER = 7, (0, 1, 3)
LENGTH = 13
ANCHOR = LENGTH - PERIOD + 1


def in_other_parts(rows: list[dict]) -> list[np.ndarray]:
    """For each hash, whether another part asked about it too."""
    sizes = [r["size"] for r in rows]
    hashes = np.concatenate([hashes_in(r) for r in rows])
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    several = np.zeros(len(hashes), bool)
    several[order[1:]] = same
    several[order[:-1]] |= same
    return np.split(several, np.cumsum(sizes)[:-1])


def under_smaller_keys(rows: list[dict]) -> list[np.ndarray]:
    """For each hash, whether another part has it under a smaller key than the smallest of its own part."""
    sizes = [r["size"] for r in rows]
    distinct, index = np.unique(np.concatenate([hashes_in(r) for r in rows]), return_inverse=True)
    keys = np.concatenate([from_planes(r["extra"], np.int64) for r in rows])
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, index, keys)
    return np.split(keys > least[index], np.cumsum(sizes)[:-1])


class _Spans:
    """Hashes of spans with the key of the document and the word position of each, in order of the keys."""

    def __init__(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        hashes, self.owner, self.at = (np.concatenate(x) if found else np.zeros(0, np.uint64) for x in (zip(*found, strict=True) if found else ((), (), ())))
        self.distinct, first, self.index = np.unique(hashes, return_index=True, return_inverse=True)
        self.earliest = self.owner[first]

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """Whether a document with a smaller key has the span, in this part or ``elsewhere``."""
        return (elsewhere[self.index] > 0) | (self.owner > self.earliest[self.index])

    def shared(self, elsewhere: np.ndarray) -> np.ndarray:
        """Whether a document with another key or in another part has the span."""
        several = elsewhere > 0
        several[self.index[self.owner > self.earliest[self.index]]] = True
        return several[self.index]


def _read(docs: pa.Table) -> tuple[np.ndarray, list[tuple[int, Words, np.ndarray]]]:
    """The keys, and for each slice the words and the sums for hashing spans of them."""
    keys = docs.column("key").fill_null(np.iinfo(np.int64).max).to_numpy()
    parts = []
    for texts in slices(docs):
        words = words_of(texts)
        parts.append((texts.first, words, prefix_sums(words.hashes)))
    return keys, parts


def _anchors(keys: np.ndarray, parts: list) -> _Spans:
    found, before = [], 0
    for first, words, sums in parts:
        at = runs_within(words.bounds, ANCHOR)
        owner = np.searchsorted(words.bounds, at, "right") - 1
        covered = np.isin((at - words.bounds[owner]) % PERIOD, COVER)
        at, owner = at[covered], owner[covered]
        found.append((span_hashes(sums, at, at + ANCHOR), keys[first + owner], at + before))
        before += len(words.hashes)
    return _Spans(found)


def _runs(keys: np.ndarray, parts: list, anchors: _Spans, elsewhere: np.ndarray) -> _Spans:
    """The thirteen-word runs that hold an anchor of several documents."""
    near = np.zeros(sum(len(w.hashes) for _, w, _ in parts) + PERIOD, np.int32)
    near[anchors.at[anchors.shared(elsewhere)].astype(np.int64)] = 1
    near = np.cumsum(near)
    found, before = [], 0
    for first, words, sums in parts:
        at = runs_within(words.bounds, LENGTH)
        low = at + before
        at = at[near[low + PERIOD - 1] > np.where(low > 0, near[low - 1], 0)]
        owner = np.searchsorted(words.bounds, at, "right") - 1
        found.append((span_hashes(sums, at, at + LENGTH), keys[first + owner], at + before))
        before += len(words.hashes)
    return _Spans(found)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_removed, kept) of each document: its words less those in runs of thirteen that a smaller key has too.

    Words are separated by ASCII white space and kept as they are, joined by one space.
    Runs are judged on the input. Null and empty texts have no words; rows that share a key are no
    source for each other; a null key counts as the largest. Bytes that are no UTF-8 are returned as replacement characters.
    """
    shared: Exchange = exchange(docs, key, buckets_per_partition=0.5)
    buckets = shared.buckets

    def ask_anchors(docs: pa.Table, _: None) -> Iterator[dict]:
        yield questions(docs.column("part")[0].as_py(), 0, _anchors(*_read(docs)).distinct, buckets)

    def ask_runs(docs: pa.Table, found: pa.Table) -> Iterator[dict]:
        if len(docs):
            ids, parts = _read(docs)
            runs = _runs(ids, parts, _anchors(ids, parts), answers_for(found, 0))
            yield questions(docs.column("part")[0].as_py(), 1, runs.distinct, buckets, runs.earliest)

    def clean(docs: pa.Table, found: pa.Table) -> Iterator[dict]:
        if not len(docs):
            return
        ids, parts = _read(docs)
        runs = _runs(ids, parts, _anchors(ids, parts), answers_for(found, 0))
        edges = np.zeros(sum(len(w.hashes) for _, w, _ in parts) + LENGTH + 1, np.int32)
        at = runs.at[runs.repeated(answers_for(found, 1))].astype(np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + LENGTH, -1)
        kept, before, keys = np.cumsum(edges) == 0, 0, docs.column("key")
        for (first, words, _), texts in zip(parts, slices(docs), strict=True):
            raw, counts, removed, left = texts.data.tobytes(), np.diff(words.bounds), [], []
            for i in range(len(texts)):
                stay = kept[before + words.bounds[i] : before + words.bounds[i + 1]]
                spelled = raw[texts.bounds[i] : texts.bounds[i + 1]].split()
                removed.append(len(stay) - int(stay.sum()))
                left.append(b" ".join(spelled if not removed[-1] else [w for w, s in zip(spelled, stay.tolist(), strict=True) if s]))
            before += len(words.hashes)
            yield {key: keys.slice(first, len(texts)).to_pylist(), "n_words": counts, "n_removed": removed, "kept": [x.decode("utf-8", "replace") for x in left]}

    anchors = resolve(shared.ask(ask_anchors), in_other_parts)
    runs = resolve(shared.ask(ask_runs, anchors), under_smaller_keys)
    return shared.finish(clean, f"`{key}` long, n_words long, n_removed long, kept string", anchors.union(runs))
