"""Web captures that say "not modified", resolved to the response they refer to.

A crawler that meets an unchanged page stores a revisit without a body. What the page
held is in the latest full response captured earlier from the same address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusprep.session import shared_dir

#: Header fields that a "not modified" answer may update (RFC 9110, 15.4.5), besides those of caching extensions.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """An address without scheme, user, default port, fragment, tracking parameters and a final slash,
    with its host in lower case and its parameters in order. Null without a host."""
    host = F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)", 1)
    path = F.regexp_extract(url, r"^(?:[^/?#]*:)?//[^/?#]+([^?#]*)", 1)
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(r"^(?:utm_[^=]*|gclid|fbclid)(?:=|$)"))), "&")
    return F.when(host != "", F.concat(F.regexp_replace(F.lower(host), r":(?:80|443)$", ""), F.regexp_replace(path, r"/+$", ""),
                                       F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _header(headers: Column, name: str) -> Column:
    value = F.trim(F.element_at(headers, name))
    return F.when(value != "", F.regexp_replace(value, "^W/", "") if name == "etag" else value)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """The response that each revisit refers to, with the headers it has after the revisit.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` and ``headers`` (a map;
    names count in any case). Status 304 is a revisit, 200 a full response; others count as
    neither. A revisit belongs to the latest response from its canonical address that was
    captured before it, or at the same time with a smaller ``record_id``. Its entity tag must be the
    response's, or without one its date of last modification, if it names any.

    Returns one row for each revisit, repeated rows included: ``record_id``, ``url``,
    ``captured_at``, ``outcome`` (``resolved``, ``changed`` if a validator differs, ``unknown`` without
    an earlier response), and, where resolved, ``response_id`` and ``headers``. Captures without time
    or host stay unknown. Other columns are left out.
    """
    shared_dir(captures.sparkSession)
    names = F.map_from_entries(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))))
    lower = F.aggregate(F.map_entries(names), F.create_map().cast("map<string,string>"),
                        lambda m, e: F.map_concat(F.map_filter(m, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))
    read = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", (F.col("status") == 304).alias("revisit"), lower.alias("headers"),
        F.when(F.col("captured_at").isNotNull(), canonical_url(F.col("url"))).alias("site"))
    usable = read.where("site is not null")
    order = ["captured_at", "record_id", "revisit"]
    # Ranges of address and time are even however often one address was captured.
    ranged = usable.repartitionByRange("site", *order).withColumn("part", F.spark_partition_id()) \
        .withColumn("response", F.when(~F.col("revisit"), F.struct("record_id", "headers"))).checkpoint()
    so_far = Window.partitionBy("part", "site").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.withColumn("response", F.last("response", ignorenulls=True).over(so_far))
    # Only an address at the border of two ranges goes on in the next: one row for each range and address there.
    edges = ranged.groupBy("part").agg(F.min("site").alias("low"), F.max("site").alias("high"))
    borders = edges.select("part", F.explode(F.array_distinct(F.array("low", "high"))).alias("site"))
    last = ranged.where("response is not null").join(F.broadcast(borders), ["part", "site"], "left_semi").groupBy("part", "site") \
        .agg(F.max_by("response", F.struct("captured_at", "record_id")).alias("response"))
    earlier = Window.partitionBy("site").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = borders.join(last, ["part", "site"], "left").select("part", "site", F.last("response", ignorenulls=True).over(earlier).alias("carried"))
    found = inside.where("revisit").join(F.broadcast(carried), ["part", "site"], "left") \
        .withColumn("response", F.coalesce("response", "carried")).drop("carried", "part")
    lost = read.where("revisit and site is null").withColumn("response", F.lit(None).cast(found.schema["response"].dataType))

    old = F.col("response.headers")
    tag, date = _header(F.col("headers"), "etag"), _header(F.col("headers"), "last-modified")
    same = F.when(tag.isNotNull(), tag.eqNullSafe(_header(old, "etag"))).when(date.isNotNull(), date.eqNullSafe(_header(old, "last-modified"))).otherwise(True)
    outcome = F.when(F.col("response").isNull(), "unknown").when(same, "resolved").otherwise("changed")
    new = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)
    return found.unionByName(lost).withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged).alias("headers"))
