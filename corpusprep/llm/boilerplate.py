"""Lines that a site repeats on many of its pages.

Navigation, banners and notices stand on a large part of a site's pages; its own
content does not. A line is judged by the share of its site's pages that have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusprep.session import shared_dir

#: A line on a larger share of its host's pages is boilerplate.
MAX_PAGE_SHARE = 0.1
#: A line on fewer pages is never boilerplate, so small sites keep their texts.
MIN_PAGES = 5


def html_lines(html: Column) -> Column:
    """The visible lines of a page: texts between block tags, without tags, scripts, styles and comments."""
    text = F.regexp_replace(html, r"(?is)<(script|style|title)\b.*?</\1\s*>|<!--.*?-->", "\n")
    text = F.regexp_replace(text, r"(?i)</?(?:b|i|u|a|em|strong|span|small|sup|sub|code|font)(?:\s[^<>]*)?>", "")
    return text_lines(F.regexp_replace(text, r"<[/!a-zA-Z][^<>]*>", "\n"))


def text_lines(text: Column) -> Column:
    """The lines of a plain text that aren't blank, without blanks around them."""
    return F.filter(F.transform(F.split(text, r"\s*\n\s*"), F.trim), lambda line: line != "")


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and a leading ``www.``; null without one."""
    host = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", F.lower(host))


def drop_site_boilerplate(pages: DataFrame, lines: Column, host: Column, page_id: str = "page_id",
                          max_page_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Pages without the lines that more than ``max_page_share`` of their host's pages have.

    ``lines`` is an array of strings and ``host`` a string, both from the columns of
    ``pages``. Returns for each row, repeated rows included: ``page_id``, ``host``,
    ``text`` (the lines left, in their order), ``n_lines`` and ``n_dropped``. Other
    columns are left out. A page counts once for a line it has several times. Lines
    on fewer than ``min_pages`` pages stay, as do all lines of pages without a host.
    Null lines count as none.
    """
    shared_dir(pages.sparkSession)
    read = pages.select(F.col(page_id).alias("page_id"), host.alias("host"),
                        F.coalesce(lines, F.array().cast("array<string>")).alias("lines"))
    sited = read.where(F.col("host").isNotNull())
    on_pages = sited.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
    counts = on_pages.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    totals = pages.select(host.alias("host")).groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    # At most 1 / max_page_share times the lines of a mean page, for any host.
    # Stored, so that the join below can split the pages of a large host.
    common = counts.join(totals, "host").where(F.col("n") > max_page_share * F.col("pages")) \
        .groupBy("host").agg(F.collect_set("line").alias("common")).checkpoint()
    # Pages without a host match nothing; keys of their own spread them over all tasks.
    keyed = read.withColumn("site", F.coalesce("host", F.concat(F.lit("\n"), F.xxhash64("lines").cast("string"))))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains(F.col("common"), F.xxhash64(x))))
    return keyed.join(common.withColumnRenamed("host", "site"), "site", "left").select(
        "page_id", "host", F.array_join(kept, "\n").alias("text"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(kept)).alias("n_dropped"))
