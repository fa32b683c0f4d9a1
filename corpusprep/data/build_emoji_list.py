"""Regenerate ``emoji_sequences.txt`` from the ICU library bundled with Spark.

The list is every RGI emoji sequence that ICU knows (``[:RGI_Emoji:]``), written
one sequence per line as space-separated hexadecimal code points. Run it with
``python -m corpusprep.data.build_emoji_list`` after upgrading Spark; it needs a
local JVM only while it runs. U+FE0F variants are expanded when the pattern is
built, not here.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUT = os.path.join(os.path.dirname(__file__), "emoji_sequences.txt")


def main() -> None:
    spark = (
        SparkSession.builder.master("local[1]")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    unicode_set = spark._jvm.com.ibm.icu.text.UnicodeSet("[:RGI_Emoji:]")
    version = spark._jvm.com.ibm.icu.util.VersionInfo.ICU_VERSION.toString()
    sequences = set()
    it = spark._jvm.com.ibm.icu.text.UnicodeSetIterator(unicode_set)
    while it.next():
        text = it.getString()
        sequences.add(" ".join(f"{ord(ch):X}" for ch in text))
    with open(OUT, "w", encoding="ascii") as handle:
        handle.write(f"# RGI emoji sequences from ICU {version}, one per line\n")
        for line in sorted(sequences, key=lambda s: [int(x, 16) for x in s.split()]):
            handle.write(line + "\n")
    spark.stop()


if __name__ == "__main__":
    main()
