"""Writing an intermediate result once so that later stages reuse it.

Several jobs read the same parsed and numbered ticks from more than one branch of
their plan. Without a cut, Spark would parse the raw JSON once per branch. The cut
is a Parquet table written under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage, so it survives the loss of an executor)
and read back, which also cuts the lineage. Writing a table takes one pass, where
an eager RDD checkpoint computes its input twice. A cluster session must name such a
folder; a local-mode session without one gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_staged = threading.local()


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, hadoop_path = file_system(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def staged_until_done(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that this thread stages inside the block when it ends; their results must be written by then."""
    outer, _staged.folders = getattr(_staged, "folders", None), []
    try:
        yield
    finally:
        for folder in _staged.folders:
            remove_folder(spark, folder)
        _staged.folders = outer


def checkpoint_dir(df: DataFrame) -> str:
    """The session's checkpoint folder, registered with the context if needed."""
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master == "local" or sc.master.startswith("local["):
        # In local mode the one machine is the whole cluster, so a scratch folder
        # of this run is as shared as any; clusters must name a shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shapecast-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once under the shared checkpoint folder and reads it back.

    Returns a streaming ``df`` unchanged.
    """
    if df.isStreaming:
        return df
    path = f"{checkpoint_dir(df).rstrip('/')}/stage-{uuid.uuid4().hex}"
    if getattr(_staged, "folders", None) is not None:
        _staged.folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_input(df: DataFrame) -> DataFrame:
    """Spreads a scan that yields fewer tasks than the cluster has cores.

    A large table already scans as many tasks and is left as it is; a few big
    row groups are shuffled round-robin so that costly parsing uses every core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    # Asking ``df.rdd`` would run the shuffles of a plan that has some.
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    if max(scans.apply(i).execute().getNumPartitions() for i in range(scans.size())) < target:
        return df.repartition(target)
    return df
