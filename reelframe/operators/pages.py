"""Operators over saved HTML pages: page state, posts and candidate links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions.jsonx import is_json
from reelframe.operators.dedup import first_per_key

CURRENT_SCRIPT = "__UNIVERSAL_DATA_FOR_REHYDRATION__"
LEGACY_SCRIPT = "SIGI_STATE"
VIDEO_DETAIL = "$['__DEFAULT_SCOPE__']['webapp.video-detail']['itemInfo']['itemStruct']"
USER_ITEMS = "$['__DEFAULT_SCOPE__']['webapp.user-detail']['itemList']"


def _script_text(html: Column, script_id: str) -> Column:
    """Text of the first <script> whose id attribute is ``script_id``; null when there is none."""
    pattern = r"(?is)<script\b[^>]*?\sid\s*=\s*[\"']?" + script_id + r"[\"']?(?:\s[^>]*)?>(.*?)</script\s*>"
    found = F.regexp_extract(html, pattern, 1)
    has = F.coalesce(html.rlike(pattern), F.lit(False))
    return F.when(has, found)


def page_state(pages: DataFrame) -> DataFrame:
    """Add ``layout`` ('current', 'legacy' or null) and ``state`` (script text as stored)."""
    cur = _script_text(F.col("html"), CURRENT_SCRIPT)
    leg = _script_text(F.col("html"), LEGACY_SCRIPT)
    staged = pages.withColumns({"_cur": cur, "_leg": leg})
    cur_ok = F.col("_cur").isNotNull() & (F.col("_cur") != "") & is_json(F.col("_cur"))
    leg_ok = F.col("_leg").isNotNull() & (F.col("_leg") != "") & is_json(F.col("_leg"))
    return staged.withColumns(
        {
            "layout": F.when(cur_ok, F.lit("current")).when(leg_ok, F.lit("legacy")),
            "state": F.when(cur_ok, F.col("_cur")).when(leg_ok, F.col("_leg")),
        }
    ).drop("_cur", "_leg")


def extract_posts(pages: DataFrame) -> DataFrame:
    """The post object of each post page, flagged when it is not the one requested."""
    st = page_state(pages.where(F.col("requested_id").isNotNull()))
    current_post = F.get_json_object(F.col("state"), VIDEO_DETAIL)
    module = F.from_json(F.get_json_object(F.col("state"), "$.ItemModule"), "map<string,string>")
    keys = F.json_object_keys(F.get_json_object(F.col("state"), "$.ItemModule"))
    first_key = F.try_element_at(keys, F.lit(1))
    chosen_key = F.when(F.try_element_at(module, F.col("requested_id")).isNotNull(), F.col("requested_id")).otherwise(first_key)
    legacy_post = F.try_element_at(module, chosen_key)
    post = F.when(F.col("layout") == "current", current_post).when(F.col("layout") == "legacy", legacy_post)
    post = F.when(F.startswith(F.ltrim(post), F.lit("{")), post)
    out = st.select("page_id", "requested_id", post.alias("post_json"), chosen_key.alias("_key"), "layout")
    out = out.where(F.col("post_json").isNotNull())
    post_id = F.coalesce(F.get_json_object("post_json", "$.id"), F.when(F.col("layout") == "legacy", F.col("_key")))
    return out.select(
        "page_id",
        "requested_id",
        post_id.alias("post_id"),
        (~post_id.eqNullSafe(F.col("requested_id"))).alias("id_mismatch"),
        "post_json",
    )


def _absolute(href: Column, base: str) -> Column:
    h = F.regexp_replace(href, "&amp;", "&")
    return (
        F.when(h.rlike(r"^(?i)https?://"), h)
        .when(F.startswith(h, F.lit("//")), F.concat(F.lit("https:"), h))
        .when(F.startswith(h, F.lit("/")), F.concat(F.lit(base), h))
        .otherwise(F.concat(F.lit(base + "/"), h))
    )


def harvest_video_links(pages: DataFrame, base: str) -> DataFrame:
    """Candidate post ids of listing pages: page-state ids first, then /video/ links, first wins."""
    st = page_state(pages.where(F.col("requested_id").isNull()))
    items = F.from_json(F.get_json_object(F.col("state"), USER_ITEMS), "array<string>")
    items = F.when(F.col("layout") == "current", items)
    state_ids = F.transform(
        F.coalesce(items, F.array().cast("array<string>")),
        lambda e: F.struct(
            F.when(F.startswith(F.ltrim(e), F.lit("{")), F.get_json_object(e, "$.id")).otherwise(e).alias("video_id"),
            F.lit(None).cast("string").alias("url"),
        ),
    )
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(r"(?is)<a\b[^>]*?\shref\s*=\s*[\"']([^\"']*)[\"']"), F.lit(1))
    links = F.transform(
        F.filter(hrefs, lambda h: F.contains(h, F.lit("/video/"))),
        lambda h: F.struct(
            F.nullif(F.regexp_extract(h, r"/video/([0-9]+)", 1), F.lit("")).alias("video_id"),
            _absolute(h, base).alias("url"),
        ),
    )
    cands = st.select("page_id", F.posexplode(F.concat(state_ids, links)).alias("_order", "c")).select(
        "page_id", "_order", F.col("c.video_id").alias("video_id"), F.col("c.url").alias("url")
    )
    cands = cands.where(F.col("video_id").isNotNull() | F.col("url").isNotNull())
    cands = cands.withColumn("_key", F.coalesce(F.col("video_id"), F.concat(F.lit("link:"), F.col("url"))))
    kept = first_per_key(cands, ["page_id", "_key"], ["_order"])
    # A listing page holds a bounded number of candidates, so ranking per page is cheap.
    w = Window.partitionBy("page_id").orderBy("_order")
    return kept.select("page_id", F.row_number().over(w).cast("int").alias("rank"), "video_id", "url")


def unseen_videos(candidates: DataFrame, stored_ids: DataFrame, wanted: int) -> DataFrame:
    """Per page, candidates not stored yet, at most ``wanted`` minus those already stored."""
    c = candidates.where(F.col("video_id").isNotNull())
    flagged = c.join(stored_ids.select("video_id").distinct().withColumn("_stored", F.lit(True)), "video_id", "left")
    flagged = flagged.withColumn("_stored", F.coalesce("_stored", F.lit(False)))
    per_page = flagged.groupBy("page_id").agg(F.count_if("_stored").alias("_s"))
    fresh = flagged.where(~F.col("_stored")).join(per_page, "page_id")
    w = Window.partitionBy("page_id").orderBy("rank")
    ranked = fresh.withColumn("new_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("new_rank") <= F.lit(wanted) - F.col("_s")).select("page_id", "new_rank", "video_id")
