"""The comment table built from flat exports of either layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.blobs import user_fields
from reelframe.functions.jsonx import as_bigint
from reelframe.functions.timex import epoch_to_utc
from reelframe.operators.dedup import first_per_key

FILE_ORDER = ["source_file", "line_no"]


def text_length(text):
    """Unicode code points of a text; 0 when null."""
    return F.coalesce(F.char_length(text), F.lit(0)).cast("int")


def first_comments(exports: DataFrame) -> DataFrame:
    """First export row per non-null cid in file order."""
    return first_per_key(exports.where(F.col("cid").isNotNull()), ["cid"], FILE_ORDER)


def enrich(comments: DataFrame) -> DataFrame:
    """Add the user fields parsed from the blob, UTC time and text length."""
    return comments.withColumns(
        {
            "_user": user_fields(F.col("user")),
            "create_ts": epoch_to_utc(F.col("create_time")),
            "text_length": text_length(F.col("text")),
        }
    ).withColumns({"parsed_unique_id": F.col("_user.unique_id"), "parsed_nickname": F.col("_user.nickname")}).drop("_user")


TABLE_INPUT = [
    "cid", "aweme_id", "source_file", "line_no", "create_time", "text", "digg_count",
    "reply_comment_total", "reply_id", "comment_language", "user",
]


def comment_table(exports: DataFrame) -> DataFrame:
    """Deduplicated, enriched comments in the shape the analyses read."""
    kept = enrich(first_comments(exports.select(*TABLE_INPUT)))
    return kept.select(
        "cid",
        F.col("aweme_id").alias("video_id"),
        "source_file",
        "line_no",
        F.col("create_ts").alias("create_time"),
        "text",
        "text_length",
        "digg_count",
        "reply_comment_total",
        "reply_id",
        "comment_language",
        F.col("parsed_unique_id").alias("user_unique_id"),
        F.col("parsed_nickname").alias("user_nickname"),
    )


def comment_view(comments: DataFrame) -> DataFrame:
    """The six columns returned to callers; missing likes and time read 0."""
    return comments.select(
        "cid",
        "text",
        F.coalesce("digg_count", F.lit(0)).alias("digg_count"),
        F.coalesce("create_time", F.lit(0)).alias("create_time"),
        "user_unique_id",
        "user_nickname",
    )


def page_comments(items: DataFrame) -> DataFrame:
    """Comments that the page engine collected, in its eleven columns; missing likes, replies and time read 0.

    ``items`` are feed items with their text.  The video is the one the page was requested for.
    """
    fields = "cid string, text string, digg_count string, reply_comment_total string, create_time string, user string"
    c = F.from_json(F.col("item"), fields)
    user = F.when(F.startswith(F.ltrim(c["user"]), F.lit("{")) & (F.size(F.json_object_keys(c["user"])) > 0), c["user"])
    u = F.from_json(user, "unique_id string, nickname string, uid string")

    def number(name: str):
        return F.coalesce(as_bigint(c[name]), F.lit(0)).alias(name)

    return items.select(
        F.nullif(c["cid"], F.lit("")).alias("cid"),
        F.col("target").alias("aweme_id"),
        c["text"].alias("text"),
        number("digg_count"),
        number("reply_comment_total"),
        number("create_time"),
        u["unique_id"].alias("user_unique_id"),
        u["nickname"].alias("user_nickname"),
        u["uid"].alias("user_uid"),
        # Written anew, so that escaped characters stand as themselves.
        F.coalesce(F.to_json(F.try_parse_json(user)), user).alias("user"),
        F.lit("dom").alias("data_collection_engine"),
        *[c for c in items.columns if c in ("captured_at", "capture_id", "pos")],
    )
