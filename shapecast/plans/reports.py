"""Text forms of forecasts: keyed JSON records and semicolon report lines.

Numbers are printed with ``format_number`` and a ``DecimalFormat`` pattern, which
rounds the exact binary value half to even, as the archived outputs do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapecast.operators.sequence import DEFAULT_BUCKET
from shapecast.plans.staging import materialize
from shapecast.sources.published import publish_records
from shapecast.sources.topics import position_headers


def fixed(x: Column, decimals: int) -> Column:
    """Exactly ``decimals`` decimals, a leading 0 and no grouping: 100.00, 0.2117."""
    return F.call_function("format_number", x, F.lit("0." + "0" * decimals))


def compact(x: Column, decimals: int) -> Column:
    """Rounded to ``decimals``, no trailing zeros, no 0 before the point: 60, .209, 0."""
    text = F.call_function("format_number", x, F.lit("#." + "#" * decimals))
    return F.regexp_replace(text, r"^(-?)0\.", "$1.")


def forecast_records(forecasts: DataFrame, ids: list[str]) -> DataFrame:
    """Keyed JSON records: key is the instrument, value a JSON object of six strings."""
    value = F.to_json(
        F.struct(
            F.col("stock_id").alias("StockID"),
            F.col("n_matches").cast("string").alias("NoOfPattern"),
            fixed(F.col("pct_up"), 2).alias("NoOfPos"),
            fixed(F.col("pct_down"), 2).alias("NoOfNeg"),
            fixed(F.col("avg_up"), 4).alias("AvgChgPos"),
            fixed(F.col("avg_down"), 4).alias("AvgChgNeg"),
        )
    )
    return forecasts.select(F.col("stock_id").alias("key"), value.alias("value"), *ids)


def java_line(df: DataFrame) -> Column:
    """'n; pct_up; pct_down; avg_up; avg_down' with 2 and 4 fixed decimals."""
    return F.concat_ws(
        "; ",
        F.col("n_matches").cast("string"),
        fixed(F.col("pct_up"), 2),
        fixed(F.col("pct_down"), 2),
        fixed(F.col("avg_up"), 4),
        fixed(F.col("avg_down"), 4),
    )


def compact_fields() -> Column:
    """The five compact fields, each with one leading space, joined by ';'."""
    parts = [
        F.col("n_matches").cast("string"),
        compact(F.col("pct_up"), 2),
        compact(F.col("pct_down"), 2),
        compact(F.col("avg_up"), 4),
        compact(F.col("avg_down"), 4),
    ]
    return F.concat_ws(";", *[F.concat(F.lit(" "), p) for p in parts])


def compact_line() -> Column:
    return compact_fields()


def instrument_compact_line() -> Column:
    """The instrument id unchanged, then ';' and the compact fields."""
    return F.concat(F.col("stock_id"), F.lit(";"), compact_fields())


def report_lines_java(chunk_forecasts: DataFrame) -> DataFrame:
    return chunk_forecasts.select("chunk", java_line(chunk_forecasts).alias("line"))


def report_lines_v2(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("partition", "offset", compact_line().alias("line"))


def report_lines_vb3(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("partition", "offset", instrument_compact_line().alias("line"))


def publish_forecasts(records: DataFrame, topic: str, job: str, number: int = 0) -> None:
    """Appends keyed forecast records to the topic stored under ``topic``, in tick order, with each firing tick's position as headers."""
    spans = [F.col("partition"), F.floor(F.col("offset") / DEFAULT_BUCKET)]
    publish_records(records, topic, job, ["partition", "offset"], spans, number, position_headers())


def file_reports(lines: DataFrame, path: str, files: DataFrame) -> DataFrame:
    """Writes one report per landed file under ``path`` (see ``write_report``) and returns the lines."""
    lines = materialize(lines)
    write_report(lines, path, files)
    return lines


def write_report(lines: DataFrame, path: str, files: DataFrame | None = None) -> None:
    """Writes one text file per input path under ``path``, lines in line order.

    ``lines`` has ``path``, ``line_no`` and ``line``. Each report replaces the
    earlier report of the same input file and leaves the others; its folder is named by the
    URL-encoded input path, so different inputs never share one. ``files`` (column ``path``)
    names every file that was processed: one without lines gets a report of one empty line.
    """
    named = lines.select("path", "line_no", "line")
    if files is not None:
        silent = files.select("path").distinct().join(lines.select("path"), "path", "left_anti")
        named = named.unionByName(silent.select("path", F.lit(0).cast("long").alias("line_no"), F.lit("").alias("line")))
    named = named.withColumn("report", F.url_encode("path"))
    (
        named.repartition("report")
        .sortWithinPartitions("report", "line_no")
        .select("report", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report")
        .text(path)
    )
