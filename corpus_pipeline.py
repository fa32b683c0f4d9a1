"""From raw documents to the token files that a model is trained on.

Each stage takes what the one before kept, as a table with the columns of ``documents``.
The last returns the places of the documents in the token files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpusprep.llm import queries
from corpusprep.llm.contamination import without_benchmark_passages
from corpusprep.llm.line_quality import good_documents, train_line_field
from corpusprep.llm.mixing import mix_sources
from corpusprep.llm.ngram_join import one_of_each_group
from corpusprep.session import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line-quality model accepts; it learns from all labels."""
    return good_documents(docs, train_line_field(docs, queries.table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies, which share 80 % of their five-word shingles."""
    return one_of_each_group(docs, n=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_passages(docs, queries.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the sources meet their target weights, in random order."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and each document's place in them."""
    return queries.documents_by_token(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``; each stage's result is written to a new shared folder and read back."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
