"""Asking, for many hashes of spans of text, where else they occur.

Documents are dealt to parts by a hash of key and text, so that neither rows without a key
nor rows that share one pile up. A part asks about each of its
distinct hashes once: sorted hashes travel to their bucket in one packed row, the bucket
compares what the parts sent, and one answer per hash travels back. However often a
span occurs, it costs a bucket at most one entry per part. Parts are sorted the same way
each time, so a later step finds which hash an answer belongs to by position alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.llm.texts import Texts, text_slices

ASKED = "part int, kind int, bucket int, size int, hashes binary, extra binary"
ANSWERED = "part int, kind int, bucket int, answer binary"
PARTS_PER_PARTITION = 2


@dataclass
class Exchange:
    """Documents with their part, and the number of buckets."""

    docs: DataFrame
    buckets: int

    def ask(self, question: Callable[[pa.Table, pa.Table | None], Iterator[dict]], answers: DataFrame | None = None) -> DataFrame:
        return self.finish(question, ASKED, answers)

    def finish(self, step: Callable[[pa.Table, pa.Table | None], Iterator[dict]], schema: str, answers: DataFrame | None) -> DataFrame:
        """Run ``step`` over each part with the answers it got; it yields columns by name."""
        fields = _arrow_schema(self.docs, schema)

        def table(parts: Iterator[dict]) -> pa.Table:
            return pa.Table.from_batches([pa.RecordBatch.from_pydict(p, schema=fields) for p in parts], schema=fields)

        if answers is None:
            return self.docs.groupBy("part").applyInArrow(lambda docs: table(step(_sorted(docs), None)), schema)
        return self.docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda docs, found: table(step(_sorted(docs), found)), schema)


def _arrow_schema(frame: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(frame.sparkSession.createDataFrame([], schema).schema)


def _sorted(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()


def exchange(docs: DataFrame, key: str, buckets_per_partition: float = 1) -> Exchange:
    """Deal ``docs`` (read as ``key`` and ``text``) to parts; only rows alike in both always share one.

    A part sends a row to each bucket, as a task sends a block to each partition of a
    shuffle, so both numbers stay close to the number of shuffle partitions.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    rows = rows.select(F.pmod(F.xxhash64("key", "text"), F.lit(PARTS_PER_PARTITION * partitions)).cast("int").alias("part"), "key", "text")
    return Exchange(rows, max(1, round(buckets_per_partition * partitions)))


def slices(docs: pa.Table) -> Iterator[Texts]:
    for chunk in docs.column("text").chunks:
        yield from text_slices(chunk)


def planes(values: np.ndarray) -> bytes:
    """Bytes of whole numbers, place by place, so that runs of zeros compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def questions(part: int, kind: int, hashes: np.ndarray, buckets: int, extra: np.ndarray | None = None) -> dict:
    """Rows that carry sorted ``hashes``, and a value for each, to their buckets."""
    bounds = np.searchsorted(bucket_of(hashes, buckets), np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(bounds))
    spans = [(bounds[b], bounds[b + 1]) for b in used]
    return {
        "part": np.full(len(used), part, np.int32), "kind": np.full(len(used), kind, np.int32), "bucket": used.astype(np.int32), "size": np.array([b - a for a, b in spans], np.int32),
        "hashes": [planes(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in spans],
        "extra": [None if extra is None else planes(extra[a:b]) for a, b in spans],
    }


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def hashes_in(row: dict) -> np.ndarray:
    return np.cumsum(from_planes(row["hashes"], np.uint64), dtype=np.uint64)


def answers_for(found: pa.Table, kind: int) -> np.ndarray:
    """One byte for each hash that the part asked about, in the order of the hashes."""
    rows = sorted((b, a) for k, b, a in zip(*(found.column(c).to_pylist() for c in ("kind", "bucket", "answer")), strict=True) if k == kind)
    return np.frombuffer(b"".join(a for _, a in rows), np.uint8)


def resolve(asked: DataFrame, rule: Callable[[list[dict]], list[np.ndarray]]) -> DataFrame:
    """Answer each bucket's questions: ``rule`` gets its rows in order of their parts and returns bytes for each."""
    fields = _arrow_schema(asked, ANSWERED)

    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("part", "ascending"), ("kind", "ascending")]).to_pylist()
        found = rule(rows)
        return pa.Table.from_pydict({c: [r[c] for r in rows] for c in ("part", "kind", "bucket")} | {"answer": [a.astype(np.uint8).tobytes() for a in found]}, schema=fields)

    return asked.groupBy("bucket").applyInArrow(run, ANSWERED)
