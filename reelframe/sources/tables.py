"""Declared schemas (DDL) of the collected-data tables and a reader that enforces them.

Reading with a declared schema keeps types stable when a folder holds files
from several collection runs, and lets Parquet prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Shared 23 video columns of a flat export, in export order.
VIDEO_COLUMNS = [
    "video_id", "video_timestamp", "video_duration", "video_locationcreated", "video_diggcount",
    "video_sharecount", "video_commentcount", "video_playcount", "video_description", "video_is_ad",
    "video_stickers", "author_username", "author_name", "author_followercount", "author_followingcount",
    "author_heartcount", "author_videocount", "author_diggcount", "author_verified", "poi_name",
    "poi_address", "poi_city", "data_collection_engine",
]

SCHEMAS: dict[str, str] = {
    "captures": (
        "capture_id bigint, run_id string, engine string, endpoint string, target string, parent_id string, "
        "pass_no int, seq bigint, request_cursor string, http_status int, captured_at timestamp, body string"
    ),
    "saved_pages": (
        "page_id bigint, run_id string, url string, requested_id string, captured_at timestamp, html string"
    ),
    "video_exports": (
        "source_file string, line_no bigint, video_id string, video_timestamp string, video_duration bigint, "
        "video_locationcreated string, video_diggcount bigint, video_sharecount bigint, "
        "video_commentcount bigint, video_playcount bigint, video_description string, video_is_ad boolean, "
        "video_stickers string, author_username string, author_name string, author_followercount bigint, "
        "author_followingcount bigint, author_heartcount bigint, author_videocount bigint, "
        "author_diggcount bigint, author_verified boolean, poi_name string, poi_address string, "
        "poi_city string, data_collection_engine string"
    ),
    "comment_exports": (
        "allow_download_photo boolean, author_pin boolean, aweme_id string, cid string, collect_stat bigint, "
        "comment_language string, comment_post_item_ids string, create_time bigint, digg_count bigint, "
        "image_list string, is_author_digged boolean, is_comment_translatable boolean, "
        "is_high_purchase_intent boolean, label_list string, no_show boolean, reply_comment string, "
        "reply_comment_total bigint, reply_id string, reply_to_reply_id string, share_info string, "
        "sort_extra_score string, sort_tags string, status bigint, stick_position bigint, text string, "
        "text_extra string, trans_btn_style bigint, user string, user_buried boolean, user_digged bigint, "
        "user_unique_id string, user_nickname string, user_uid string, data_collection_engine string, "
        "source_file string, line_no bigint"
    ),
    "research_videos": (
        "id string, username string, region_code string, favorites_count bigint, create_time bigint, "
        "video_description string, voice_to_text string, video_duration bigint, "
        "video_mention_list array<string>, video_label string, video_tag string, "
        "hashtag_names array<string>, hashtag_info_list string, share_count bigint, view_count bigint, "
        "like_count bigint, comment_count bigint, music_id string, effect_ids array<string>, "
        "playlist_id string, is_stem_verified boolean, sticker_info_list string, effect_info_list string, "
        "query_keyword string, query_hashtag string, scraped_at timestamp"
    ),
    "research_comments": (
        "id string, text string, like_count bigint, reply_count bigint, parent_comment_id string, "
        "create_time bigint, video_id string, scraped_at timestamp"
    ),
    "scraper_items": (
        "item_seq bigint, dataset_id string, source_file string, received_at timestamp, item string"
    ),
    "targets": (
        "request_id bigint, kind string, raw string, requested_count int, date_start string, "
        "date_end string, requested_at timestamp"
    ),
    "stored_files": (
        "path string, kind string, size_bytes bigint, data_rows bigint, modified_at timestamp"
    ),
}


# Responses archived by batch runs also say how many items the call asked for (null: all).
SCHEMAS["batch_captures"] = SCHEMAS["captures"] + ", max_items int"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
