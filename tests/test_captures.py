"""Capture jobs against plain-Python readings of the same bodies."""

import datetime as dt
import functools
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelframe.operators.captures import flatten_post

def loads(body):
    try:
        return json.loads(body), True
    except (TypeError, ValueError):
        return None, False


def test_sticker_texts_are_joined(spark):
    """The posts are made up: two stickers with texts, one without, and a post without stickers."""
    posts = ['{"id": "1", "stickersOnItem": [{"stickerText": ["a", "b"]}, {}, {"stickerText": ["c"]}]}', '{"id": "2", "stickersOnItem": []}', '{"id": "3"}']
    flat = spark.createDataFrame([(p,) for p in posts], "item string").select(*flatten_post(F.col("item"), "api"))
    assert {r.video_id: r.video_stickers for r in flat.collect()} == {"1": "a;b;c", "2": None, "3": None}


def caps(data_dir):
    c = pd.read_parquet(os.path.join(data_dir, "captures.parquet"))
    c = c.drop_duplicates("capture_id")
    c["http_status"] = c["http_status"].astype("object").where(c["http_status"].notna(), None)
    return c


def epoch(v):
    try:
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(v))
    except (TypeError, ValueError):
        return None
