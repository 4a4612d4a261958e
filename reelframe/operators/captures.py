"""Operators over archived responses (the ``captures`` table).

Bodies stay text until an operator needs them; each operator parses only
the paths it reads, with leaves declared as text and cast afterwards, so a
counter written as "12" or a createTime written as prose never fails a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.jsonx import as_bigint, as_bool, has_key, is_json_object, is_zero
from reelframe.functions.responses import OK, response_class
from reelframe.functions.text import safe_file_part
from reelframe.functions.timex import epoch_to_utc

# Raw web-API post with every leaf read as text.
POST_SCHEMA = (
    "id string, createTime string, desc string, isAd string, locationCreated string, "
    "video struct<duration: string, playAddr: string, downloadAddr: string>, "
    "stats struct<diggCount: string, shareCount: string, commentCount: string, playCount: string>, "
    "author struct<id: string, uniqueId: string, nickname: string, secUid: string, verified: string>, "
    "authorStats struct<followerCount: string, followingCount: string, heartCount: string, videoCount: string, "
    "diggCount: string>, "
    "poi struct<name: string, address: string, city: string>, "
    "stickersOnItem array<struct<stickerText: array<string>>>, "
    "imagePost struct<images: array<struct<imageURL: struct<urlList: array<string>>>>>"
)

# Mirror post with every leaf read as text.
MIRROR_POST_SCHEMA = (
    "id string, video_id string, title string, desc string, create_time string, duration string, region string, "
    "play string, hdplay string, hd string, digg_count string, share_count string, comment_count string, "
    "play_count string, is_ad string, "
    "author struct<unique_id: string, nickname: string, follower_count: string, following_count: string, "
    "heart_count: string, aweme_count: string, digg_count: string, verified: string>"
)

COMMENT_SCHEMA = (
    "cid string, id string, aweme_id string, video_id string, text string, create_time string, "
    "digg_count string, reply_comment_total string, reply_total string, reply_id string, "
    "comment_language string, user string"
)
USER_SCHEMA = "uid string, id string, unique_id string, nickname string"


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per capture id (stored copies of a row are identical)."""
    return captures.dropDuplicates(["capture_id"])


def with_class(captures: DataFrame) -> DataFrame:
    """Add ``response_class``, unless it is there; the body is parsed once, into a column the rules share."""
    if "response_class" in captures.columns:
        return captures
    staged = captures.withColumn("_v", F.try_parse_json(F.col("body")))
    cls = response_class(F.col("engine"), F.col("endpoint"), F.col("http_status"), F.col("body"), F.col("_v"))
    return staged.withColumn("response_class", cls).drop("_v")


def ok_pages(captures: DataFrame) -> DataFrame:
    """Rows classed as successful responses."""
    return with_class(captures).where(F.col("response_class") == OK).drop("response_class")


def _object_elements(arr: Column) -> Column:
    """Raw JSON texts of the elements of an ``array<string>`` that are objects."""
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda e: F.startswith(F.ltrim(e), F.lit("{")))


def _is_nonempty_object(raw: Column) -> Column:
    return F.coalesce(F.startswith(F.ltrim(raw), F.lit("{")) & (F.size(F.json_object_keys(raw)) > 0), F.lit(False))


def mirror_code_ok(body: Column) -> Column:
    """True when a mirror body is a JSON object whose code equals 0."""
    code = F.to_json(F.try_variant_get(F.try_parse_json(body), "$.code", "variant"))
    return is_json_object(body) & is_zero(code)


def explode_items(df: DataFrame, items: Column, keep_objects: bool = True, pos_after_filter: bool = False) -> DataFrame:
    """One row per element with ``item_pos`` (array position) and ``item`` (raw JSON)."""
    arr = _object_elements(items) if (keep_objects and pos_after_filter) else items
    out = df.select("*", F.posexplode(arr).alias("item_pos", "item"))
    if keep_objects and not pos_after_filter:
        out = out.where(F.startswith(F.ltrim(F.col("item")), F.lit("{")))
    return out


def web_posts(captures: DataFrame) -> DataFrame:
    """Raw web-API posts: one row per object element of a body's itemList."""
    api = distinct_captures(captures.where(F.col("engine") == "api")).where(is_json_object(F.col("body")))
    items = F.from_json(F.col("body"), "itemList array<string>").getField("itemList")
    return explode_items(api, items)


def flatten_post(item: Column, engine: str) -> list[Column]:
    """The 23 shared video columns from a raw web-API post."""
    p = F.from_json(item, POST_SCHEMA)
    stickers = F.flatten(
        F.transform(
            F.coalesce(p["stickersOnItem"], F.array().cast("array<struct<stickerText: array<string>>>")),
            lambda s: F.coalesce(s["stickerText"], F.array().cast("array<string>")),
        )
    )
    return [
        p["id"].alias("video_id"),
        epoch_to_utc(as_bigint(p["createTime"])).alias("video_timestamp"),
        as_bigint(p["video"]["duration"]).alias("video_duration"),
        p["locationCreated"].alias("video_locationcreated"),
        as_bigint(p["stats"]["diggCount"]).alias("video_diggcount"),
        as_bigint(p["stats"]["shareCount"]).alias("video_sharecount"),
        as_bigint(p["stats"]["commentCount"]).alias("video_commentcount"),
        as_bigint(p["stats"]["playCount"]).alias("video_playcount"),
        p["desc"].alias("video_description"),
        F.coalesce(as_bool(p["isAd"]), F.lit(False)).alias("video_is_ad"),
        F.when(F.size(stickers) > 0, F.array_join(stickers, ";")).alias("video_stickers"),
        p["author"]["uniqueId"].alias("author_username"),
        p["author"]["nickname"].alias("author_name"),
        as_bigint(p["authorStats"]["followerCount"]).alias("author_followercount"),
        as_bigint(p["authorStats"]["followingCount"]).alias("author_followingcount"),
        as_bigint(p["authorStats"]["heartCount"]).alias("author_heartcount"),
        as_bigint(p["authorStats"]["videoCount"]).alias("author_videocount"),
        as_bigint(p["authorStats"]["diggCount"]).alias("author_diggcount"),
        F.coalesce(as_bool(p["author"]["verified"]), F.lit(False)).alias("author_verified"),
        p["poi"]["name"].alias("poi_name"),
        p["poi"]["address"].alias("poi_address"),
        p["poi"]["city"].alias("poi_city"),
        F.lit(engine).alias("data_collection_engine"),
    ]


def flatten_videos(captures: DataFrame) -> DataFrame:
    """Web-API posts from any feed page as rows of the shared video columns."""
    return web_posts(captures).select("capture_id", F.col("item_pos").cast("int"), *flatten_post(F.col("item"), "api"))


def mirror_posts(captures: DataFrame) -> DataFrame:
    """Raw mirror posts: data.videos, or data itself when it is an array."""
    rows = distinct_captures(captures.where(F.col("engine") == "tikwm")).where(mirror_code_ok(F.col("body")))
    parsed = F.from_json(F.col("body"), "data string")
    data = parsed.getField("data")
    as_list = F.from_json(data, "array<string>")
    nested = F.from_json(data, "videos array<string>").getField("videos")
    items = F.when(F.startswith(F.ltrim(data), F.lit("[")), as_list).otherwise(nested)
    return explode_items(rows, items)


def _truthy_text(c: Column) -> Column:
    return F.when((c.isNotNull()) & (c != ""), c)


def adapt_mirror_post(item: Column) -> list[Column]:
    """The shared video columns from a mirror post."""
    p = F.from_json(item, MIRROR_POST_SCHEMA)
    a = p["author"]
    return [
        F.coalesce(_truthy_text(p["video_id"]), p["id"]).alias("video_id"),
        epoch_to_utc(as_bigint(p["create_time"])).alias("video_timestamp"),
        as_bigint(p["duration"]).alias("video_duration"),
        p["region"].alias("video_locationcreated"),
        as_bigint(p["digg_count"]).alias("video_diggcount"),
        as_bigint(p["share_count"]).alias("video_sharecount"),
        as_bigint(p["comment_count"]).alias("video_commentcount"),
        as_bigint(p["play_count"]).alias("video_playcount"),
        F.coalesce(_truthy_text(p["title"]), p["desc"]).alias("video_description"),
        F.coalesce(as_bool(p["is_ad"]), F.lit(False)).alias("video_is_ad"),
        F.lit(None).cast("string").alias("video_stickers"),
        a["unique_id"].alias("author_username"),
        a["nickname"].alias("author_name"),
        as_bigint(a["follower_count"]).alias("author_followercount"),
        as_bigint(a["following_count"]).alias("author_followingcount"),
        as_bigint(a["heart_count"]).alias("author_heartcount"),
        as_bigint(a["aweme_count"]).alias("author_videocount"),
        as_bigint(a["digg_count"]).alias("author_diggcount"),
        F.coalesce(as_bool(a["verified"]), F.lit(False)).alias("author_verified"),
        F.lit(None).cast("string").alias("poi_name"),
        F.lit(None).cast("string").alias("poi_address"),
        F.lit(None).cast("string").alias("poi_city"),
        F.lit("tikwm").alias("data_collection_engine"),
    ]


def adapt_mirror_videos(captures: DataFrame) -> DataFrame:
    """Mirror posts mapped onto the shared video columns."""
    return mirror_posts(captures).select("capture_id", F.col("item_pos").cast("int"), *adapt_mirror_post(F.col("item")))


def _requested_video(endpoint: Column) -> Column:
    return F.when(F.col("endpoint") == "comment_replies", F.col("parent_id")).otherwise(F.col("target"))


def web_comments(captures: DataFrame) -> DataFrame:
    """Raw web-API comments with the video each page was requested for."""
    rows = distinct_captures(
        captures.where((F.col("engine") == "api") & F.col("endpoint").isin("video_comments", "comment_replies"))
    ).where(is_json_object(F.col("body")))
    items = F.from_json(F.col("body"), "comments array<string>").getField("comments")
    return explode_items(rows, items).withColumn("requested_video", _requested_video(F.col("endpoint")))


def flatten_comments(captures: DataFrame) -> DataFrame:
    """Web-API comments as export comment columns; the requested video overrides aweme_id."""
    c = F.from_json(F.col("item"), COMMENT_SCHEMA)
    user_raw = c["user"]
    user_obj = F.when(F.startswith(F.ltrim(user_raw), F.lit("{")), user_raw)
    u = F.from_json(user_obj, USER_SCHEMA)
    return web_comments(captures).select(
        "capture_id",
        F.col("item_pos").cast("int"),
        c["cid"].alias("cid"),
        F.col("requested_video").alias("aweme_id"),
        c["text"].alias("text"),
        as_bigint(c["create_time"]).alias("create_time"),
        as_bigint(c["digg_count"]).alias("digg_count"),
        as_bigint(c["reply_comment_total"]).alias("reply_comment_total"),
        c["reply_id"].alias("reply_id"),
        c["comment_language"].alias("comment_language"),
        u["unique_id"].alias("user_unique_id"),
        u["nickname"].alias("user_nickname"),
        u["uid"].alias("user_uid"),
        user_obj.alias("user"),
        F.lit("api").alias("data_collection_engine"),
    )


def mirror_comments(captures: DataFrame) -> DataFrame:
    """Raw mirror comments with the requested video."""
    rows = distinct_captures(
        captures.where((F.col("engine") == "tikwm") & F.col("endpoint").isin("video_comments", "comment_replies"))
    ).where(mirror_code_ok(F.col("body")))
    items = F.from_json(F.col("body"), "data struct<comments: array<string>>").getField("data").getField("comments")
    return explode_items(rows, items).withColumn("requested_video", _requested_video(F.col("endpoint")))


def adapt_mirror_comments(captures: DataFrame) -> DataFrame:
    """Mirror comments as export columns; mirror names fill only absent export names."""
    item = F.col("item")
    c = F.from_json(item, COMMENT_SCHEMA)
    user_raw = c["user"]
    user_obj = F.when(F.startswith(F.ltrim(user_raw), F.lit("{")), user_raw)
    u = F.from_json(user_obj, USER_SCHEMA)
    return mirror_comments(captures).select(
        "capture_id",
        F.col("item_pos").cast("int"),
        F.when(has_key(item, "cid"), c["cid"]).otherwise(c["id"]).alias("cid"),
        F.col("requested_video").alias("aweme_id"),
        c["text"].alias("text"),
        as_bigint(c["create_time"]).alias("create_time"),
        as_bigint(c["digg_count"]).alias("digg_count"),
        as_bigint(F.when(has_key(item, "reply_comment_total"), c["reply_comment_total"]).otherwise(c["reply_total"])).alias(
            "reply_comment_total"
        ),
        u["unique_id"].alias("user_unique_id"),
        u["nickname"].alias("user_nickname"),
        F.when(has_key(user_obj, "uid"), u["uid"]).otherwise(u["id"]).alias("user_uid"),
        F.lit("tikwm").alias("data_collection_engine"),
    )


def unnest_search_videos(captures: DataFrame) -> DataFrame:
    """Post ids of video-search pages whatever list shape each page used."""
    rows = distinct_captures(
        captures.where((F.col("engine") == "api") & (F.col("endpoint") == "search_videos"))
    ).where(is_json_object(F.col("body")))
    p = F.from_json(F.col("body"), "item_list array<string>, itemList array<string>, data array<string>")
    from_data = F.transform(
        _object_elements(p["data"]),
        lambda e: F.coalesce(
            *[
                F.when(_is_nonempty_object(F.from_json(e, f"{k} string").getField(k)), F.from_json(e, f"{k} string").getField(k))
                for k in ("item", "item_info", "itemInfo")
            ]
        ),
    )
    chosen = (
        F.when(F.size(p["item_list"]) > 0, p["item_list"])
        .when(F.size(p["itemList"]) > 0, p["itemList"])
        .otherwise(F.filter(from_data, lambda e: e.isNotNull()))
    )
    posts = rows.select("capture_id", "target", F.posexplode(_object_elements(chosen)).alias("item_pos", "post"))
    return posts.select(
        "capture_id", "target", F.col("item_pos").cast("int"), F.get_json_object("post", "$.id").alias("video_id")
    )


def unnest_search_entities(captures: DataFrame) -> DataFrame:
    """Users from user-search pages and hashtags from mirror hashtag-search pages."""
    users = distinct_captures(
        captures.where((F.col("engine") == "api") & (F.col("endpoint") == "search_users"))
    ).where(is_json_object(F.col("body")))
    ul = F.from_json(F.col("body"), "user_list array<string>").getField("user_list")
    infos = F.filter(
        F.transform(_object_elements(ul), lambda e: F.from_json(e, "user_info string").getField("user_info")),
        lambda u: _is_nonempty_object(u),
    )
    user_rows = users.select("capture_id", F.posexplode(infos).alias("item_pos", "obj")).select(
        "capture_id",
        F.col("item_pos").cast("int"),
        F.lit("user").alias("entity_kind"),
        F.get_json_object("obj", "$.secUid").alias("entity_id"),
        F.get_json_object("obj", "$.uniqueId").alias("name"),
        as_bigint(F.get_json_object("obj", "$.followerCount")).alias("metric"),
    )
    tags = distinct_captures(
        captures.where((F.col("engine") == "tikwm") & (F.col("endpoint") == "search_hashtags"))
    ).where(mirror_code_ok(F.col("body")))
    cl = F.from_json(F.col("body"), "data struct<challenge_list: array<string>>").getField("data").getField("challenge_list")
    tag_rows = tags.select("capture_id", F.posexplode(_object_elements(cl)).alias("item_pos", "obj")).select(
        "capture_id",
        F.col("item_pos").cast("int"),
        F.lit("hashtag").alias("entity_kind"),
        F.get_json_object("obj", "$.id").alias("entity_id"),
        F.get_json_object("obj", "$.cha_name").alias("name"),
        as_bigint(F.get_json_object("obj", "$.view_count")).alias("metric"),
    )
    return user_rows.unionByName(tag_rows)


DETAIL_KINDS = {"user_detail": "user", "hashtag_detail": "hashtag", "sound_detail": "sound", "playlist_detail": "playlist"}


def entity_profiles(captures: DataFrame) -> DataFrame:
    """One row per (kind, target) from the latest successful detail response."""
    kind = F.lit(None).cast("string")
    for ep, k in DETAIL_KINDS.items():
        kind = F.when(F.col("endpoint") == ep, F.lit(k)).otherwise(kind)
    details = ok_pages(captures.where(F.col("endpoint").isin(*DETAIL_KINDS))).withColumn("kind", kind)
    latest = details.groupBy("kind", "target").agg(
        F.max_by(
            F.struct("engine", "captured_at", "body"), F.struct("captured_at", "capture_id")
        ).alias("r")
    )
    body = F.col("r.body")
    mirror = F.col("r.engine") == "tikwm"

    def g(path):
        return F.get_json_object(body, path)

    sec_uid = F.when(F.col("kind") == "user", F.when(mirror, g("$.data.user.secUid")).otherwise(g("$.userInfo.user.secUid")))
    nickname = F.when(F.col("kind") == "user", F.when(mirror, g("$.data.user.nickname")).otherwise(g("$.userInfo.user.nickname")))
    video_count = F.when(
        F.col("kind") == "user",
        as_bigint(F.when(mirror, g("$.data.stats.videoCount")).otherwise(g("$.userInfo.stats.videoCount"))),
    )
    entity_id = (
        F.when(
            F.col("kind") == "hashtag",
            F.when(mirror, F.coalesce(g("$.data.ch_id"), g("$.data.id"))).otherwise(g("$.challengeInfo.challenge.id")),
        )
        .when(F.col("kind") == "sound", F.coalesce(g("$.musicInfo.music.id"), g("$.music.id")))
        .when(F.col("kind") == "playlist", F.coalesce(g("$.mixInfo.id"), g("$.mix.id")))
    )
    return latest.select(
        "kind",
        "target",
        F.col("r.engine").alias("engine"),
        F.col("r.captured_at").alias("captured_at"),
        sec_uid.alias("sec_uid"),
        nickname.alias("nickname"),
        video_count.alias("video_count"),
        entity_id.alias("entity_id"),
        body.alias("payload"),
    )


def media_manifest(captures: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Media files each collected post needs, minus files already held."""
    posts = web_posts(captures).select("capture_id", "item_pos", "item")
    posts = posts.select(
        F.get_json_object("item", "$.id").alias("video_id"), "capture_id", "item_pos", "item"
    )
    from reelframe.operators.dedup import first_per_key

    first = first_per_key(posts, ["video_id"], ["capture_id", "item_pos"])
    p = F.from_json(F.col("item"), POST_SCHEMA)
    author = safe_file_part(F.coalesce(p["author"]["uniqueId"], F.lit("")))
    prefix = F.when(author != "", F.concat(author, F.lit("_"))).otherwise(F.lit(""))
    base = F.concat(prefix, F.col("video_id"))
    first = first.select("video_id", p["imagePost"]["images"].alias("images"), p["video"].alias("video"), base.alias("base"))
    slides = first.where(F.col("images").isNotNull()).select(
        "video_id", "base", F.posexplode("images").alias("i", "img")
    ).select(
        "video_id",
        (F.col("i") + 1).cast("int").alias("slide"),
        F.try_element_at(F.col("img.imageURL.urlList"), F.lit(1)).alias("url"),
        "base",
    ).where(F.col("url").isNotNull() & (F.col("url") != ""))
    slides = slides.select(
        "video_id", "slide", "url", F.concat("base", F.lit("_slide_"), F.col("slide").cast("string"), F.lit(".jpeg")).alias("file_name")
    )
    videos = first.where(F.col("images").isNull()).select(
        "video_id",
        F.lit(None).cast("int").alias("slide"),
        F.coalesce(_truthy_text(F.col("video.downloadAddr")), _truthy_text(F.col("video.playAddr"))).alias("url"),
        F.concat("base", F.lit(".mp4")).alias("file_name"),
    ).where(F.col("url").isNotNull())
    held = stored_files.select(F.col("path"))
    wanted = slides.unionByName(videos)
    return wanted.join(held, F.concat(F.lit("media/"), wanted["file_name"]) == held["path"], "left_anti")
