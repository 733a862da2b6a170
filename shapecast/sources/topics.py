"""Kafka-shaped topics and landed files, as batch or streaming DataFrames.

A topic table has the columns a Kafka source returns: ``key BINARY, value BINARY,
topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT``.
The same rows come from a live broker (``format("kafka")``) or from a stored copy
in Parquet, so every job takes a DataFrame of that shape and does not care which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shapecast.plans.staging import materialize

# Columns of a record as a Kafka source returns it.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Landed text files of one JSON tick per line, with their position.
TICK_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Bare prices delivered in chunks.
PRICE_CHUNK_SCHEMA = StructType(
    [
        StructField("chunk", LongType()),
        StructField("seq", LongType()),
        StructField("price", StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Reads one stored table ``<tables_dir>/<name>.parquet`` in batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_topic_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored topic, with the Kafka source's explicit schema."""
    return read_table(spark, tables_dir, name, TOPIC_SCHEMA)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isDirectory(hpath)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, with an explicit schema.

    A table stored as a folder is watched as it is; a table stored as one file is
    picked out of its folder by name, so new files landing beside it are not read.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_topic_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic read as a stream, with the Kafka source's explicit schema."""
    return stream_table(spark, tables_dir, name, TOPIC_SCHEMA, files_per_trigger)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest", streaming: bool = True) -> DataFrame:
    """A live topic. Needs the Spark Kafka connector on the class path.

    ``starting`` is ``latest`` or ``earliest``; a streaming query resumes from its
    checkpoint, which takes the place of consumer-group offsets.
    """
    source = spark.readStream if streaming else spark.read
    return (
        source.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publishes ``key`` (optional), ``value`` and ``headers`` (optional) to a topic.

    Batch frames are written at once; streaming frames start a query that needs a
    checkpoint location. Spark's Kafka sink is at-least-once, so records carry
    their source position in headers for readers to drop repeats.
    """
    if df.isStreaming:
        return (
            df.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def position_headers(partition: str = "partition", offset: str = "offset"):
    """Kafka headers naming a record's source position, as UTF-8 text."""
    return F.array(
        F.struct(F.lit("partition").alias("key"), F.col(partition).cast("string").cast("binary").alias("value")),
        F.struct(F.lit("offset").alias("key"), F.col(offset).cast("string").cast("binary").alias("value")),
    )


def _split_lines(reader, path: str) -> DataFrame:
    """Lines of text files (column ``line``), each with its file, the file's size and the split that it was read in."""
    names = {"file_path": "path", "file_block_start": "split", "file_size": "size"}
    return reader.option("lineSep", "\n").text(path).select(*[F.col(f"_metadata.{k}").alias(v) for k, v in names.items()], F.col("value").alias("line"))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as ``path, line_no, line``, line numbers from 1.

    Lines end with ``\\n``; a trailing carriage return stays on its line, and the empty piece after a
    final newline is not a line. Large files are read in several splits.
    """
    return number_lines(_split_lines(spark.read, path))


def stream_landed_files(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Text files as they land. A micro-batch holds whole files, read in splits; ``number_lines`` turns it into ``path, line_no, line``."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _split_lines(reader, path)


def number_lines(read: DataFrame) -> DataFrame:
    """Numbers the lines of whole files, as their splits were read.

    Lines are stored once with their place in their split, and a running total over the splits'
    line counts gives the numbers.
    """
    lines = materialize(read.select("path", "split", "size", F.monotonically_increasing_id().alias("id"), "line"))
    # A task reads a split's lines in a row, so their ids are consecutive.
    splits = lines.groupBy("path", "split", "size").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    whole = Window.partitionBy("path")
    before = F.sum("n").over(whole.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    # The reader drops the three bytes of a leading byte-order mark, which is put back; a final newline may be missing.
    marked = F.col("size") - F.sum("bytes").over(whole) > 1
    splits = splits.select("path", "split", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"), marked.alias("marked"))
    numbered = lines.join(splits, ["path", "split"]).withColumn("line_no", F.col("id") + F.col("shift"))
    line = F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return numbered.select("path", "line_no", line.alias("line"))
