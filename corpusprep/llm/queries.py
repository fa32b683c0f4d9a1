"""Ready-to-run jobs over a folder of Parquet tables, with the parameters used in production.

Each function takes a ``SparkSession`` and the folder that holds ``documents.parquet``,
``pages.parquet`` and the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusprep.llm.boilerplate import drop_site_boilerplate, html_lines, url_host
from corpusprep.llm.contamination import benchmark_passages
from corpusprep.llm.divergence import judge_documents
from corpusprep.llm.lexical_search import search_documents
from corpusprep.llm.line_quality import MIN_SCORE, score_documents, train_line_field
from corpusprep.llm.main_text import learn_weights, main_text
from corpusprep.llm.manifest import prove_rows
from corpusprep.llm.mixing import mix_sources
from corpusprep.llm.ngram_join import ngram_components
from corpusprep.llm.recurrent_lm import score_likelihood
from corpusprep.llm.sharding import shard_documents
from corpusprep.llm.tokenfiles import read_token_files, write_token_files
from corpusprep.session import fresh_folder

#: Shares of the training mix by source: one large crawl, and twenty smaller sources of which the first five count double.
SOURCE_WEIGHTS = {"src0": 0.2} | {f"src{k}": 0.06 if k <= 5 else 0.035 for k in range(1, 21)}

SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that the sources meet ``SOURCE_WEIGHTS``."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of web pages without the lines that their sites repeat."""
    pages = table(spark, data_dir, "pages")
    return drop_site_boilerplate(pages, html_lines(F.col("html")), url_host(F.col("url")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return judge_documents(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (covered > 0).alias("contaminated"), "longest_match")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for every document, with shards near equal in bytes."""
    return shard_documents(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of ``folds`` parts, dealt by the CRC-32 of the column as text; null falls into none."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    field = train_line_field(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return score_documents(docs, field).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files, which are written first."""
    return documents_by_token(spark, table(spark, data_dir, "documents"))


def documents_by_token(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files in a new folder, and read their places back."""
    path = fresh_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, path, tokenizer, end_id=2, lower_case=True)
    return read_token_files(spark, path, with_ids=False)


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the group that nearly equal sets of three-word shingles put them in."""
    return ngram_components(table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model of six sevenths of them."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    return score_likelihood(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents against the root of their manifest, with a copy in which some lengths were changed."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(chosen, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proven = prove_rows(table(spark, data_dir, "documents"), {"n_chars": changed})
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("path.digest", ""), 256).alias("proof_sha256"), "folded_root",
        F.col("folded_root").eqNullSafe(F.col("root")).alias("verified"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by the words they share."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), learn_weights(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
