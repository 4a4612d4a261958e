"""What counts as JSON, and how archived responses are classed by it."""

import pytest
from pyspark.sql import functions as F

from reelframe.functions.jsonx import is_json
from reelframe.functions.responses import response_class

# Made-up bodies: (text, is it one JSON value, class as a web-API hashtag page).
BODIES = [
    ('{"statusCode":0,"a":1}', True, "ok"),
    ('  {"statusCode":0,"a":[1,{"b":null}]}\n', True, "ok"),
    ('{"statusCode":0,"a":1,"a":2}', True, "ok"),
    ('{"statusCode":5,"a":1,"a":2}', True, "status:5"),
    ('{"a":1,"a":2,"itemList":[]}', True, "ok"),
    ('{"statusCode":0,"a":1}}', False, "decode"),
    ('{"statusCode":0}{"statusCode":5}', False, "decode"),
    ('{"statusCode":0},{"statusCode":5}', False, "decode"),
    ('{"statusCode":0,"a":"cut', False, "decode"),
    ('{"statusCode":0,"a":[1,2}', False, "decode"),
    ("{'statusCode': 0, 'a': 1}", False, "decode"),
    ("<html>refused</html>", False, "decode"),
    ('[{"statusCode":0}]', True, "error"),
    ("           ", False, "decode"),
    (None, False, "challenged"),
]


@pytest.fixture(scope="module")
def judged(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "i int, body string")
    cls = response_class(F.lit("api"), F.lit("hashtag_videos"), F.lit(200), F.col("body"))
    return {r["i"]: (r["valid"], r["cls"]) for r in df.select("i", is_json(F.col("body")).alias("valid"), cls.alias("cls")).collect()}


@pytest.mark.parametrize("i", range(len(BODIES)))
def test_bodies(judged, i):
    assert judged[i] == BODIES[i][1:]
