"""A restart-safe micro-batch log and its merge-on-read view.

Streaming jobs that must publish results for windows or keys that stay open
at the end of the input (counts per window, sessions, upserts) write, for
every micro-batch, that batch's partial result into its own folder
``<path>/batch_id=<id>``. A replayed batch (after a crash between the write
and the checkpoint commit) overwrites its own folder with the same rows, so
nothing is counted twice; the streaming checkpoint makes a restart resume at
the first uncommitted batch. Readers combine the partial results of all
batches (sum, latest-wins, interval merge), so the published table is always
complete for the input processed so far, including windows that are still
open.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

BatchWriter = Callable[[DataFrame, int], None]


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed copy."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written to the log at ``path`` (columns of ``schema`` plus
    ``batch_id``); empty when no batch has run yet."""
    full = f"{schema}, batch_id BIGINT"
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def run_available(stream_writer, checkpoint: str) -> None:
    """Start a configured ``DataStreamWriter`` with the given checkpoint,
    process all input available now, and wait for it to finish."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
