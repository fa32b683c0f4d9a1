"""Readers for the input tables, each with its declared schema.

Reading with an explicit schema avoids schema inference, fails fast when a
column changes type, and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "social_posts": (
        "post_id BIGINT, author_id BIGINT, lang STRING, source STRING, "
        "created_at TIMESTAMP, ingested_at TIMESTAMP, reply_to BIGINT, body STRING"
    ),
    "post_updates": (
        "update_id BIGINT, post_id BIGINT, action STRING, updated_at TIMESTAMP, body STRING"
    ),
    "post_feed": "feed_id BIGINT, received_at TIMESTAMP, payload STRING",
    "authors": (
        "author_id BIGINT, handle STRING, display_name STRING, home_lang STRING, "
        "joined_at TIMESTAMP, verified BOOLEAN"
    ),
    "clean_configs": "config_id BIGINT, label STRING, config_json STRING",
    "lemma_lexicon": "form STRING, lemma STRING, pos STRING",
    "stop_words": "entry_id BIGINT, language STRING, word STRING",
    "emoji_names": "emoji STRING, name STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    With ``spread``, a scan that yields fewer partitions than the session has
    cores is spread over all cores (see :func:`spread_for_cpu`).
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread_for_cpu(df) if spread else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when it has fewer partitions.

    Cleaning is regex work, far more CPU than I/O per byte. A Parquet file
    written as one row group is read by one task, and a per-row cleaning job
    over it would keep one core busy. A large table scans as many splits and
    is returned unchanged, so no shuffle is added where the scan is already
    parallel. Only the partition count is looked at; nothing is executed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A table is normally a folder of Parquet files, and every new file becomes
    input. When ``<name>.parquet`` is a single file, its folder is streamed
    with a filter on that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def require_string(df: DataFrame, column: str) -> None:
    """Refuse a text column that is missing or not a string, before any job runs."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} not found; have {df.columns}")
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.StringType):
        raise TypeError(f"column {column!r} must be a string column, not {dtype.simpleString()}")
