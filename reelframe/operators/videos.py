"""The typed video table built from flat exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.timex import parse_naive_time
from reelframe.operators.dedup import first_per_key
from reelframe.sources.tables import VIDEO_COLUMNS

FILE_ORDER = ["source_file", "line_no"]


def typed_videos(exports: DataFrame) -> DataFrame:
    """Every export row, with upload time as ``timestamp_ntz`` and empty ids as null.

    Nothing is deduplicated: the analysis counts a video once per row.
    """
    cols = ["source_file", "line_no", *VIDEO_COLUMNS]
    return exports.select(
        *[
            parse_naive_time(F.col(c)).alias(c)
            if c == "video_timestamp"
            else F.nullif(F.col(c), F.lit("")).alias(c)
            if c == "video_id"
            else F.col(c)
            for c in cols
        ]
    )


def unparsed_times(exports: DataFrame) -> DataFrame:
    """One row counting export rows whose upload time did not parse."""
    return exports.select(
        F.count_if(parse_naive_time(F.col("video_timestamp")).isNull()).alias("unparsed_times"),
        F.count(F.lit(1)).alias("rows"),
    )


def video_table(exports: DataFrame) -> DataFrame:
    """First typed row per non-empty video id in file order."""
    return first_per_key(typed_videos(exports).where(F.col("video_id").isNotNull()), ["video_id"], FILE_ORDER)
