"""Intake of raw JSON post deliveries.

The fields of a post are read from its payload as ``VARIANT`` values, which keep
the JSON type: an integer literal stays an integer, while a quoted number is a
string and ``1.5``, ``1.0`` or ``1e3`` become decimals or doubles. That makes the
validity rules exact without a Python worker. Of a repeated key, the last value
counts.

A delivery is valid when the payload is a JSON object whose ``post_id`` is a
JSON integer that fits in 64 bits and whose ``text`` is a JSON string. Valid
deliveries are reduced to one per ``post_id`` (latest ``received_at``, then
larger ``feed_id``); invalid ones go to a quarantine table with the first
reason they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The typed post schema extracted from a valid payload.
POST_SCHEMA = "post_id BIGINT, author_id BIGINT, lang STRING, text STRING, created_at TIMESTAMP"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_ISO_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"


_FIELDS = ("post_id", "author_id", "lang", "text", "created_at")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(payload: Column) -> Column:
    """Whether the whole text is one JSON object.

    Spark's JSON functions stop after the first value and ignore what follows. Text
    after the object can close a surrounding array or a surrounding object, but not
    both, so the payload must read as the only value of either.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"":'), payload, F.lit("}")))) == 1
    return F.from_json(payload, "map<string,string>", _STRICT).isNotNull() & F.coalesce(in_array & in_object, F.lit(False))


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every delivery with its parse: feed_id, received_at, payload, reason
    (NULL when valid) and the typed post columns."""
    fields = F.from_json("payload", ", ".join(f"{name} VARIANT" for name in _FIELDS), _STRICT)
    parsed = feed.select("feed_id", "received_at", "payload", is_json_object(F.col("payload")).alias("is_object"), fields.alias("v"))
    pid, author, lang, text, created = (F.col(f"v.{name}") for name in _FIELDS)
    pid_ok = F.coalesce(_type(pid).isin(*_INTEGER_TYPES), F.lit(False))
    text_ok = F.coalesce(_type(text) == "STRING", F.lit(False))
    reason = (
        F.when(~F.col("is_object"), "unreadable")
        .when(~pid_ok, "bad_post_id")
        .when(~text_ok, "bad_text")
    )
    created_text = F.when(_type(created) == "STRING", F.variant_get(created, "$", "string"))
    created_at = F.when(
        created_text.rlike(_ISO_SECONDS),
        F.try_to_timestamp(created_text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    return parsed.select(
        "feed_id",
        "received_at",
        "payload",
        reason.alias("reason"),
        F.when(pid_ok, F.variant_get(pid, "$", "bigint")).alias("post_id"),
        F.when(_type(author).isin(*_INTEGER_TYPES), F.variant_get(author, "$", "bigint")).alias("author_id"),
        F.when(_type(lang) == "STRING", F.variant_get(lang, "$", "string")).alias("lang"),
        F.when(text_ok, F.variant_get(text, "$", "string")).alias("text"),
        created_at.alias("created_at"),
    )


def valid_posts(parsed: DataFrame) -> DataFrame:
    """One row per valid post_id: the delivery with the latest received_at,
    then the larger feed_id. ``max`` of a struct ordered by those two fields is
    an ordinary aggregate with a map-side partial step, so a post_id delivered
    many times is still one small row per partition before the shuffle."""
    ok = parsed.where(F.col("reason").isNull())
    best = F.max(
        F.struct("received_at", "feed_id", "author_id", "lang", "text", "created_at")
    ).alias("b")
    return ok.groupBy("post_id").agg(best).select(
        "post_id",
        F.col("b.author_id").alias("author_id"),
        F.col("b.lang").alias("lang"),
        F.col("b.text").alias("text"),
        F.col("b.created_at").alias("created_at"),
        F.col("b.feed_id").alias("feed_id"),
        F.col("b.received_at").alias("received_at"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid deliveries: feed_id, received_at, reason, payload (unchanged)."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed_id", "received_at", "reason", "payload"
    )


def ingest_post_feed(feed: DataFrame) -> DataFrame:
    return valid_posts(parse_feed(feed))


def quarantine_post_feed(feed: DataFrame) -> DataFrame:
    return quarantine(parse_feed(feed))


def write_intake(feed: DataFrame, posts_path: str, quarantine_path: str) -> None:
    """Batch intake: parse once, write valid posts and the quarantine table."""
    parsed = parse_feed(feed)
    valid_posts(parsed).write.mode("overwrite").parquet(posts_path)
    quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
