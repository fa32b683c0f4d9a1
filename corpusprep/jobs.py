"""Clean a text column of a Parquet table as a configuration file says.

Run as ``python -m corpusprep.jobs SOURCE TARGET --text body --config cleaning.json``.
"""

from __future__ import annotations

import argparse
import dataclasses

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from corpusprep.plans.config import load_config_file
from corpusprep.plans.lemmas import lemmatize_tokens, lexicon_tokens
from corpusprep.plans.pipeline import clean_text
from corpusprep.sources.tables import require_string


def clean_table(spark: SparkSession, source: str, target: str, text_col: str = "body", config_path: str | None = None,
                lexicon_path: str | None = None, out_col: str = "clean") -> None:
    """Write the table at ``source`` with its cleaned text added as ``out_col`` to a new table at ``target``.

    All rows and columns stay as they are. Without a readable configuration file only white space is
    normalised. A rejected configuration raises an error before anything is read or written, as
    does a text column that is missing or no string, or a table that has ``out_col`` already; an existing
    ``target`` is never overwritten. If the configuration asks for lemmas, they come from the table
    (form, lemma) at ``lexicon_path``.
    """
    cfg = load_config_file(config_path)
    if cfg.lemmatize and not lexicon_path:
        raise ValueError("lemmas need a lexicon")
    rows = spark.read.parquet(source)
    require_string(rows, text_col)
    if out_col in rows.columns:
        raise ValueError(f"the table has a column {out_col!r} already")
    if cfg.lemmatize:
        text = clean_text(F.col(text_col), dataclasses.replace(cfg, lemmatize=False))
        tokens = rows.withColumn(out_col, lexicon_tokens(text))
        rows = lemmatize_tokens(tokens, out_col, spark.read.parquet(lexicon_path)) \
            .withColumn(out_col, F.nullif(F.array_join(out_col, " "), F.lit("")))
    else:
        rows = rows.withColumn(out_col, clean_text(F.col(text_col), cfg))
    rows.write.mode("errorifexists").parquet(target)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("--text", default="body")
    parser.add_argument("--config")
    parser.add_argument("--lexicon")
    args = parser.parse_args()
    clean_table(SparkSession.builder.getOrCreate(), args.source, args.target, args.text, args.config, args.lexicon)


if __name__ == "__main__":
    main()
