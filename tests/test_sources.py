from __future__ import annotations
from shapecast.sources.topics import read_landed_files


def test_landed_files_keep_line_numbers(spark, scratch):
    # Made-up landed files: Windows line ends, a byte-order mark, blank lines and trailing spaces.
    (scratch / "a.txt").write_bytes('﻿{"StockID":"A","price":"1"}\r\n\r\n{"StockID":"A","price":"2"}  \r\n'.encode("utf-8"))
    (scratch / "b.txt").write_bytes(b'x\ny\n\nz')
    (scratch / "c.txt").write_bytes(b"")
    rows = read_landed_files(spark, str(scratch)).collect()
    got = sorted((r["path"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in rows)
    assert got == [
        ("a.txt", 1, '﻿{"StockID":"A","price":"1"}\r'),
        ("a.txt", 2, "\r"),
        ("a.txt", 3, '{"StockID":"A","price":"2"}  \r'),
        ("b.txt", 1, "x"),
        ("b.txt", 2, "y"),
        ("b.txt", 3, ""),
        ("b.txt", 4, "z"),
    ]


def test_files_of_several_splits_keep_line_numbers(spark, scratch):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    texts = {f"{name}.txt": [f"{name}{i * i}\r" if i % 5 else "" for i in range(n)] for name, n in (("a", 700), ("b", 3), ("c", 2500))}
    for name, lines in texts.items():
        (scratch / name).write_bytes("\n".join(lines).encode())
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        rows = read_landed_files(spark, str(scratch)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = {(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    assert {(r["path"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in rows} == want and len(rows) == len(want)
