"""How many tokens each text has, without encoding what most texts repeat.

Texts are cut into pieces that a tokenizer encodes alike wherever they stand. A task looks up the
length of each piece in two tiers: a compact table of frequent pieces that is broadcast once, then
a cache of the worker process, which encodes a piece when it first meets it. Pieces are never
shuffled, and a text's count is the same whatever either tier holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shapecast.llm.hashtables import HashTable
from shapecast.llm.models import score_texts
from shapecast.llm.texts import Texts, text_slices
from shapecast.llm.tokens import byte_tokenizer, piece_hashes, pieces_at, read_file

CACHED = 1_000_000
"""Pieces that a worker process keeps before it starts anew."""

_caches: dict[str, HashTable] = {}


def _piece_lengths(texts: Texts, content: str, frequent: HashTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and token count of each piece of the texts."""
    tokenizer = byte_tokenizer(content, False)
    starts = tokenizer.starts(texts)
    hashes = piece_hashes(texts, starts)
    lengths = frequent.get(hashes)
    rare = np.flatnonzero(lengths < 0)
    cache = _caches.setdefault(content, HashTable())
    lengths[rare] = cache.get(hashes[rare])
    unknown = rare[lengths[rare] < 0]
    if len(unknown):
        new, first, place = np.unique(hashes[unknown], return_index=True, return_inverse=True)
        found = np.array([len(ids) for ids in tokenizer.encode(pieces_at(texts, starts, unknown[first]))], np.int32)
        lengths[unknown] = found[place]
        if cache.used > CACHED:
            cache = _caches[content] = HashTable()
        cache.add(new, found)
    return starts, hashes, lengths


def _token_counts(texts: Texts, content: str, frequent: HashTable) -> np.ndarray:
    starts, _, lengths = _piece_lengths(texts, content, frequent)
    counts = np.diff(np.append(0, np.cumsum(lengths, dtype=np.int64))[np.searchsorted(starts, texts.bounds)])
    tokenizer = byte_tokenizer(content, False)
    raw = texts.data.tobytes()
    for special in tokenizer.specials:
        at = raw.find(special)
        while at >= 0:
            i = int(np.searchsorted(texts.bounds, at, "right")) - 1
            a, b = texts.bounds[i : i + 2].tolist()
            counts[i] = len(tokenizer.encode([raw[a:b]])[0])
            at = raw.find(special, b)
    return counts


def frequent_pieces(docs: DataFrame, content: str, texts: int = 2000, most: int = 1 << 16, tasks: int = 8) -> HashTable:
    """Token counts of the ``most`` pieces that occur most often in about ``texts`` sampled documents.

    Each of a fixed number of tasks returns at most ``most`` pieces, 16 bytes each, so what reaches the
    driver has a fixed bound. The sample decides only which lengths are at hand, never a count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [p[1:] for batch in batches for t in text_slices(batch.column("text")) for p in [_piece_lengths(t, content, HashTable())]]
        if parts:
            hashes, lengths = (np.concatenate(p) for p in zip(*parts, strict=True))
            found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            top = np.argsort(-counts, kind="stable")[:most]
            packed = [found[top], lengths[first[top]], counts[top].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed], names=["hashes", "lengths", "counts"])

    share = min(1.0, texts / max(1, docs.count()))
    rows = docs.select("text").sample(share, seed=17).repartition(tasks).mapInArrow(count, "hashes binary, lengths binary, counts binary").collect()
    table = HashTable()
    if rows:
        hashes, lengths, counts = (np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate((np.uint64, np.int32, np.int32)))
        found, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        top = np.argsort(-np.bincount(place, counts), kind="stable")[:most]
        table.add(found[top], lengths[first[top]])
    return table


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with its ``text`` column replaced by ``n_bytes`` and ``n_tokens``, one row for each row.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file, which only the driver reads. No begin,
    end or padding tokens count. A null text counts as empty, with 0 of both. Stretches that are no UTF-8
    count as replacement characters. Pieces are told apart by 64-bit hashes.
    """
    content = read_file(tokenizer).decode()
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, content))
    return score_texts(docs, lambda texts: {"n_bytes": np.diff(texts.bounds), "n_tokens": _token_counts(texts, content, frequent.value)}, "n_bytes long, n_tokens long")
