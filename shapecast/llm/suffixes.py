"""Removal of long byte strings that occur more than once, with suffix arrays over candidate stretches.

All starts of 200-byte strings whose smallest 100-byte hash is the same form a
stretch. Equal strings have the same smallest hash, so they lie in stretches of
one group, and stretches alone in their group are dropped. Stretches equal as a
whole are repeated as a whole; of each such set one goes on, as do all others
of its group. Their text meets in one bucket, where a suffix array brings equal
strings next to each other. A group with very many different stretches would be too
much for one bucket: its strings are looked up by hash instead, spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shapecast.llm.exchange import answers_for, bucket_of, exchange, from_planes, hashes_in, planes, questions, resolve, slices
from shapecast.llm.texts import BYTE_VALUES, mix, prefix_sums, span_hashes

LENGTH = 200
CORE = 100
WIDE_GROUP = 256
SORTED_BYTES = 1 << 19
REPEATED, SENT, WIDE = 1, 2, 4
SEVERAL, DOUBLED = np.uint64(1), np.uint64(2)


def suffix_order(texts: list[bytes], starts: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the joined texts of the suffixes that begin in the first ``starts[i]`` bytes of text i, sorted to ``depth`` bytes.

    Two stages: suffixes smaller than their successors are sorted directly; each other one
    follows from its successor when the buckets of first bytes are scanned in order.
    """
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    raw = b"\0".join(texts) + b"\0"
    text = np.frombuffer(raw, np.uint8).astype(np.int16) + 1
    text[ends] = 0
    place = np.arange(len(text))
    change = np.where(np.append(text[:-1] != text[1:], True), place, len(text))
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = text[change] < np.append(text, -1)[change + 1]
    smaller[ends] = True
    stop = np.minimum.accumulate(np.where(smaller, place, len(text))[::-1])[::-1]
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, begins, 1)
    np.add.at(edges, stop[begins + starts - 1] + 1, -1)
    wanted = np.cumsum(edges[:-1]) > 0

    direct = np.flatnonzero(smaller & wanted)
    limit = np.minimum(direct + depth, ends[np.searchsorted(ends, direct)])
    keys = [raw[a:b] for a, b in zip(direct.tolist(), limit.tolist(), strict=True)]
    direct = direct[np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)]
    direct = direct[np.argsort(text[direct], kind="stable")]
    cuts = np.searchsorted(text[direct], np.arange(258))

    induced: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []
    for byte in range(257):
        here = found = np.concatenate([np.zeros(0, np.int64), *induced[byte]])
        while len(found):
            found = found[found > 0] - 1
            found = found[(text[found] == byte) & wanted[found] & ~smaller[found]]
            here = np.concatenate((here, found))
        here = np.concatenate((here, direct[cuts[byte] : cuts[byte + 1]]))
        out.append(here)
        before = here[here > 0] - 1
        before = before[(text[before] > byte) & wanted[before]]
        before = before[np.argsort(text[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(part):
                induced[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which of its ``length``-byte strings also starts elsewhere in these texts; each has at least one."""
    counts = np.array([len(t) - length + 1 for t in texts])
    begins = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
    raw = b"\0".join(texts) + b"\0" * 8
    whole = np.zeros(len(raw), bool)
    for begin, count in zip(begins.tolist(), counts.tolist(), strict=True):
        whole[begin : begin + count] = True
    order = suffix_order(texts, counts, length)
    order = order[whole[order]]
    eights = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    left, right = order[:-1], order[1:]
    for at in [*range(0, length - 8, 8), length - 8]:  # common prefixes of neighbours, eight bytes at a time
        same = eights[left + at] == eights[right + at]
        left, right = left[same], right[same]
    found = np.zeros(len(raw), bool)
    found[left] = found[right] = True
    return [found[a : a + n] for a, n in zip(begins.tolist(), counts.tolist(), strict=True)]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class _Stretches:
    """Stretches [first, last] of starts with their group, content hash and flags; positions count from the part's first byte."""

    first: np.ndarray
    last: np.ndarray
    group: np.ndarray
    content: np.ndarray

    def __post_init__(self) -> None:
        order = np.lexsort((self.content, self.group))
        group, content = self.group[order], self.content[order] >> np.uint64(2)
        new = np.append(True, (group[1:] != group[:-1]) | (content[1:] != content[:-1])) if len(order) else np.zeros(0, bool)
        self.index = np.empty(len(order), np.int64)
        self.index[order] = np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        self.sample = order[heads]
        self.groups = group[heads]
        several = np.diff(np.append(heads, len(order))) > 1
        self.contents = self.content[self.sample] | np.where(several, SEVERAL, np.uint64(0))


def _stretches(docs: pa.Table) -> tuple[_Stretches, bytes]:
    found, raws, before = [], [], 0
    for texts in slices(docs):
        data, size = texts.data, len(texts.data)
        raws.append(data.tobytes())
        if size >= LENGTH:
            sums = prefix_sums(BYTE_VALUES[data])
            cores = span_hashes(sums, np.arange(size - CORE + 1), np.arange(CORE, size + 1))
            width = LENGTH - CORE + 1
            least = _sliding(cores, width, np.minimum)
            padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
            chosen = np.flatnonzero(_sliding(padded, width, np.maximum) == cores)
            twice = np.unique(cores[chosen[1:]][(np.diff(chosen) <= width) & (cores[chosen[1:]] == cores[chosen[:-1]])])
            valid = np.zeros(len(least) + 1, np.int32)
            long = np.flatnonzero(np.diff(texts.bounds) >= LENGTH)
            np.add.at(valid, texts.bounds[long], 1)
            np.add.at(valid, texts.bounds[long + 1] - LENGTH + 1, -1)
            inside = np.cumsum(valid[:-1]) > 0
            opens = inside & np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
            opens[texts.bounds[long]] = True
            first = np.flatnonzero(opens)
            last = np.flatnonzero(inside & np.append(opens[1:] | ~inside[1:], True))
            content = span_hashes(sums, first, last + LENGTH) & ~np.uint64(3)
            # Smallest hashes crowd at the low end; mixed again, groups spread evenly over the buckets.
            found.append((first + before, last + before, mix(least[first]), content | np.where(np.isin(least[first], twice), DOUBLED, np.uint64(0))))
        before += size
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)]
    return _Stretches(*columns), b"".join(raws)


def _sort_out(rows: list[dict], widest: int) -> list[np.ndarray]:
    """What happens to each stretch of a bucket: REPEATED as a whole, SENT on to be compared, in a group WIDE of more than ``widest``."""
    sizes = [r["size"] for r in rows]
    groups = np.concatenate([hashes_in(r) for r in rows])
    contents = np.concatenate([from_planes(r["extra"], np.uint64) for r in rows])
    order = np.lexsort((np.arange(len(groups)), contents >> np.uint64(2), groups))
    group, content = groups[order], contents[order]
    new_group = np.append(True, group[1:] != group[:-1])
    new = new_group | np.append(True, content[1:] >> np.uint64(2) != content[:-1] >> np.uint64(2))
    kind, family = np.cumsum(new) - 1, np.cumsum(new_group) - 1
    often = np.bincount(kind, 1.0 + ((content & SEVERAL) > 0)) > 1
    kinds, alone = np.bincount(family[new]), np.bincount(family[new], ~often) > 0
    repeated = often[kind]
    varied = kinds[family] > 1
    sent = np.where(repeated, new & varied & alone[family], varied | ((content & DOUBLED) > 0))
    out = np.zeros(len(groups), np.uint8)
    out[order] = REPEATED * repeated + SENT * sent + WIDE * (kinds[family] > widest)
    return np.split(out, np.cumsum(sizes)[:-1])


def _batches(groups: np.ndarray, lengths: list[int]) -> Iterator[list[int]]:
    """Indices of whole groups, about ``SORTED_BYTES`` of text at a time."""
    batch, size, last = [], 0, None
    for i in np.argsort(groups, kind="stable").tolist():
        if size >= SORTED_BYTES and groups[i] != last:
            yield batch
            batch, size = [], 0
        batch.append(i)
        size += lengths[i]
        last = groups[i]
    yield batch


def _compare(rows: list[dict]) -> list[np.ndarray]:
    """Which strings of the stretches sent to a bucket are repeated: by suffix array, or by hash for wide groups."""
    out: list[np.ndarray] = [np.zeros(0, np.uint8)] * len(rows)
    texts, owner, groups = [], [], []
    for i, r in enumerate(rows):
        if r["kind"] == 1:
            group, lengths = from_planes(r["extra"], np.uint64).reshape(2, -1)
            ends = np.cumsum(lengths.astype(np.int64)).tolist()
            texts += [r["hashes"][a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            owner += [i] * len(ends)
            groups.append(group)
    if texts:
        found: list = [None] * len(texts)
        for batch in _batches(np.concatenate(groups), [len(t) for t in texts]):
            for i, part in zip(batch, repeated_starts([texts[i] for i in batch]), strict=True):
                found[i] = part
        cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
        for i in set(owner):
            out[i] = np.concatenate(found[cuts[i] : cuts[i + 1]])
    hashed = [i for i, r in enumerate(rows) if r["kind"] == 2]
    if hashed:
        hashes = np.concatenate([hashes_in(rows[i]) for i in hashed])
        _, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        several = np.concatenate([from_planes(rows[i]["extra"], np.uint8) for i in hashed]) > 0
        for i, part in zip(hashed, np.split((counts[index] > 1) | several, np.cumsum([rows[i]["size"] for i in hashed])[:-1]), strict=True):
            out[i] = part
    return out


def _starts(stretches: _Stretches, which: np.ndarray) -> np.ndarray:
    first, counts = stretches.first[which], stretches.last[which] - stretches.first[which] + 1
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _hashed(raw: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of the strings at ``starts``, the index of each start's, and how often each occurs."""
    data, found = np.frombuffer(raw, np.uint8), np.zeros(len(starts), np.uint64)
    for a in range(0, len(data), 1 << 20):
        here = slice(*np.searchsorted(starts, (a, a + (1 << 20))))
        at = starts[here] - a
        found[here] = span_hashes(prefix_sums(BYTE_VALUES[data[a : a + (1 << 20) + LENGTH]]), at, at + LENGTH)
    return np.unique(mix(found), return_inverse=True, return_counts=True)


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", widest: int = WIDE_GROUP) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) of each document: its bytes less every 200-byte string that occurs again.

    All copies go, the first one too; occurrences may overlap and may lie in one document, and
    none crosses documents. Strings are judged on the input. A null text is empty. ``kept`` is binary,
    since a cut may fall inside a character. Rows that repeat are each other's copies. Groups of more than
    ``widest`` different stretches are compared by hash.
    """
    shared = exchange(docs, key, buckets_per_partition=0.5)
    buckets = shared.buckets

    def ask_groups(docs: pa.Table, _: None) -> Iterator[dict]:
        found, _raw = _stretches(docs)
        yield questions(docs.column("part")[0].as_py(), 0, found.groups, buckets, found.contents)

    def wide_starts(found: _Stretches, fate: np.ndarray) -> np.ndarray:
        return np.sort(_starts(found, found.sample[fate & (SENT | WIDE) == SENT | WIDE]))

    def ask_strings(docs: pa.Table, answers: pa.Table) -> Iterator[dict]:
        if not len(docs):
            return
        (found, raw), part = _stretches(docs), docs.column("part")[0].as_py()
        fate = answers_for(answers, 0)
        sent = np.flatnonzero(fate & (SENT | WIDE) == SENT)
        bounds = np.searchsorted(bucket_of(found.groups[sent], buckets), np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(bounds)).tolist():
            here = sent[bounds[b] : bounds[b + 1]]
            which = found.sample[here]
            texts = [raw[x : y + LENGTH] for x, y in zip(found.first[which].tolist(), found.last[which].tolist(), strict=True)]
            yield {"part": [part], "kind": [1], "bucket": [b], "size": [len(texts)], "hashes": [b"".join(texts)], "extra": [planes(np.concatenate((found.groups[here], np.array([len(t) for t in texts], np.uint64))))]}
        hashes, _index, counts = _hashed(raw, wide_starts(found, fate))
        yield questions(part, 2, hashes, buckets, (counts > 1).astype(np.uint8))

    def clean(docs: pa.Table, answers: pa.Table) -> Iterator[dict]:
        if not len(docs):
            return
        found, raw = _stretches(docs)
        fate = answers_for(answers, 0)
        edges = np.zeros(len(raw) + 1, np.int16)  # at most LENGTH strings of each kind cover a byte
        whole = np.flatnonzero(fate[found.index] & REPEATED)
        np.add.at(edges, found.first[whole], 1)
        np.add.at(edges, found.last[whole] + LENGTH, -1)
        single = _starts(found, found.sample[fate & (SENT | WIDE) == SENT])[answers_for(answers, 1) > 0]
        wide = wide_starts(found, fate)
        wide = wide[answers_for(answers, 2)[_hashed(raw, wide)[1]] > 0]
        for at in (single, wide):
            np.add.at(edges, at, 1)
            np.add.at(edges, at + LENGTH, -1)
        gone = np.cumsum(edges, dtype=np.int16, out=edges)[:-1] > 0
        data, before, keys = np.frombuffer(raw, np.uint8), 0, docs.column("key")
        for texts in slices(docs):
            spans = [(before + a, before + b) for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True)]
            removed = [gone[a:b] for a, b in spans]
            yield {
                key: keys.slice(texts.first, len(texts)).to_pylist(), "n_bytes": np.diff(texts.bounds), "n_removed": [int(r.sum()) for r in removed],
                "n_spans": [int(np.count_nonzero(r[1:] & ~r[:-1]) + r[:1].sum()) for r in removed], "kept": [data[a:b][~r].tobytes() for (a, b), r in zip(spans, removed, strict=True)],
            }
            before += len(texts.data)

    groups = resolve(shared.ask(ask_groups), lambda rows: _sort_out(rows, widest))
    strings = resolve(shared.ask(ask_strings, groups), _compare)
    return shared.finish(clean, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary", groups.union(strings))
