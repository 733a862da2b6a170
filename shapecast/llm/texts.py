"""Vectorised work on whole texts inside tasks: words, hashes of spans, and slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 20
"""Text bytes that a task turns into arrays at a time; one longer text forms a slice of its own."""

SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def byte_class(members: bytes) -> np.ndarray:
    """Truth table over byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(SPACES)
ALPHANUMERIC = byte_class(bytes([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is data[bounds[i]:bounds[i + 1]]. A null text is empty."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into runs of whole texts of about ``limit`` bytes."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` hashes any span of ``values`` in constant time."""
    power, _ = _powers(1 << max(21, int(len(values)).bit_length()))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end]; equal spans hash alike wherever they lie."""
    _, inverse = _powers(1 << max(21, int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a slice: byte spans, hashes, and ``bounds`` such that text i has words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def word_counts(texts: Texts, members: np.ndarray = NOT_SPACE) -> np.ndarray:
    """How many maximal runs of ``members`` bytes each text has."""
    inside = members[texts.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = texts.bounds[1:-1]
    edges = edges[edges < len(inside)]
    opens[edges] = inside[edges]
    sums = np.append(0, np.cumsum(opens))
    return sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]


def words_of(texts: Texts, members: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``members`` bytes in each text; ``lower`` turns A-Z into a-z first."""
    data = LOWER[texts.data] if lower else texts.data
    inside = members[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def runs_within(bounds: np.ndarray, size: int) -> np.ndarray:
    """Start positions of the runs of ``size`` elements that lie inside one text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    firsts = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return firsts + np.arange(len(firsts))
