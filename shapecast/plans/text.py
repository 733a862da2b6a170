"""Jobs over the plain string topic: scan, pass-through and upper-casing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_text_topic(raw: DataFrame) -> DataFrame:
    """Only the payload as UTF-8 text, with the position that orders it."""
    return raw.select("partition", "offset", F.col("value").cast("string").alias("value"))


def non_empty_text(raw: DataFrame) -> DataFrame:
    """Payloads that are neither null nor zero bytes long, unchanged (no trimming)."""
    kept = raw.filter(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return kept.select("partition", "offset", F.col("value").cast("string").alias("value"))


def uppercase_text(raw: DataFrame) -> DataFrame:
    """Each whole payload upper-cased with the full Unicode mapping ('ß' gives 'SS')."""
    return raw.select("partition", "offset", F.upper(F.col("value").cast("string")).alias("value"))


# Reference SQL (DuckDB) for read_text_topic: the payload decoded as UTF-8.
TEXT_SCAN_SQL = """
SELECT partition, "offset", decode(value) AS value
FROM text_feed
"""

# Reference SQL (DuckDB) for the pass-through of non-empty payloads.
NON_EMPTY_TEXT_SQL = """
SELECT partition, "offset", decode(value) AS value
FROM text_feed
WHERE value IS NOT NULL AND octet_length(value) > 0
"""
