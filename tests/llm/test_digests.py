"""Named jobs over stored tables: the digests of what stays, against texts and items worked out by hand."""

from __future__ import annotations

import hashlib

import pytest

from shapecast.llm import queries


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


PASSAGE = " ".join(f"w{i}" for i in range(13))
STRING = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(200))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: a passage and a string that two of them share, a near copy, and texts without words."""
    folder = tmp_path_factory.mktemp("tables")
    docs = [
        (1, f"first {PASSAGE} end"),
        (2, f"Second  {PASSAGE}\tÉnd"),
        (3, f"<{STRING}>"),
        (4, f"{STRING}é{STRING}"),
        (5, f"FIRST {PASSAGE} end"),
        (6, None),
        (7, ""),
    ]
    rows = [(key, text, "en", "web") for key, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    items = [(10, PASSAGE.upper()), (9, "second W0"), (8, "absent"), (7, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def rows_of(frame):
    return {r["doc_id"]: tuple(r)[1:] for r in frame.collect()}


def test_overlap_names_its_items(spark, tables):
    found = rows_of(queries.benchmark_overlap(spark, tables))
    assert found[1] == found[5] == (15, 13, 1, digest("10"), True)
    assert found[2] == (15, 14, 2, digest("10,9"), True)
    assert found[3] == (1, 0, 0, digest(""), False)
    assert found[6] == found[7] == (0, 0, 0, digest(""), False)


def test_passages_leave_the_other_words(spark, tables):
    found = rows_of(queries.passage_removal(spark, tables))
    assert found[1] == (15, 0, digest(f"first {PASSAGE} end"))
    assert found[2] == (15, 13, digest("Second Énd"))
    # "end" follows the passage in the first document too, so the window that ends with it goes as well.
    assert found[5] == (15, 14, digest("FIRST"))
    assert found[6] == found[7] == (0, 0, digest(""))


def test_strings_leave_the_other_bytes(spark, tables):
    found = rows_of(queries.string_removal(spark, tables))
    assert found[3] == (202, 200, 1, digest("<>"))
    assert found[4] == (402, 400, 2, digest("é"))
    assert found[1] == (len(f"first {PASSAGE} end"), 0, 0, digest(f"first {PASSAGE} end"))
    assert found[6] == found[7] == (0, 0, 0, digest(""))


def test_near_copies_are_named_by_the_smallest_id(spark, tables):
    found = rows_of(queries.near_copies(spark, tables))
    assert found == {1: (13, 1), 2: (13, 2), 3: (1, 3), 4: (1, 4), 5: (13, 1), 6: (0, 6), 7: (0, 7)}
