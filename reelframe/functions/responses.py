"""Response classes of archived requests.

A collection run must tell a real empty result from a failed request.  The
class is computed from the capture row alone, so it is one column
expression that Catalyst can push into any plan over captures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.functions.jsonx import has_key, has_variant_key, is_json, is_json_object, is_zero, opens_object

# Top-level keys whose presence marks a successful web-API response, per endpoint.
EXPECTED_KEYS = {
    "user_detail": ["userInfo"],
    "hashtag_detail": ["challengeInfo"],
    "video_comments": ["comments"],
    "search_users": ["user_list"],
    "search_videos": ["data", "item_list", "itemList"],
    "sound_detail": ["musicInfo", "music"],
    "playlist_detail": ["mixInfo", "mix"],
}
DEFAULT_EXPECTED_KEYS = ["itemList"]

# Mirror messages that mean a rate limit when the code is -1 (lower-cased substrings).
RATE_LIMIT_WORDS = ["rate", "limit", "quota", "too many"]
# Mirror messages that mean a deterministic data error (lower-cased substrings).
DATA_ERROR_PHRASES = ["parsing is failed", "please check", "not found", "invalid", "does not exist", "no data"]

OK = "ok"


def _any_contains(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(F.contains(text, F.lit(w)), F.lit(False))
    return cond


def _equals_number(raw_json: Column, value: int) -> Column:
    """True when a raw JSON value is a number equal to ``value`` (a quoted string never is)."""
    is_number = raw_json.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    return F.coalesce(is_number & (raw_json.try_cast("double") == F.lit(float(value))), F.lit(False))


def _raw_field(body: Column, v: Column, key: str) -> Column:
    """Raw JSON of a top-level field; objects with repeated keys have no variant and are read from the text."""
    return F.when(v.isNull(), F.get_json_object(body, f"$.{key}")).otherwise(
        F.to_json(F.try_variant_get(v, f"$.{key}", "variant"))
    )


def _has_expected_key(endpoint: Column, body: Column, v: Column) -> Column:
    def present(key: str) -> Column:
        return F.when(v.isNull(), has_key(body, key)).otherwise(has_variant_key(v, key))

    branches = None
    for ep, keys in EXPECTED_KEYS.items():
        cond = F.lit(False)
        for k in keys:
            cond = cond | present(k)
        branches = (F.when(endpoint == ep, cond) if branches is None else branches.when(endpoint == ep, cond))
    default = F.lit(False)
    for k in DEFAULT_EXPECTED_KEYS:
        default = default | present(k)
    return branches.otherwise(default)


def web_api_class(endpoint: Column, body: Column, v: Column | None = None) -> Column:
    """Class of a web-API or page-engine response; ``v`` may pass ``try_parse_json(body)``."""
    v = F.try_parse_json(body) if v is None else v
    status_raw = _raw_field(body, v, "statusCode")
    status_text = F.coalesce(F.get_json_object(body, "$.statusCode"), F.lit(""))
    obj = opens_object(body)  # known to be valid once the 'decode' rule has passed
    return (
        F.when(body.isNull() | (F.length(body) < 10), F.lit("challenged"))
        .when(~is_json(body), F.lit("decode"))
        .when(obj & (is_zero(status_raw) | _has_expected_key(endpoint, body, v)), F.lit(OK))
        .when(obj, F.concat(F.lit("status:"), status_text))
        .otherwise(F.lit("error"))
    )


def mirror_class(http_status: Column, body: Column, v: Column | None = None) -> Column:
    """Class of a mirror response; ``v`` may pass ``try_parse_json(body)``."""
    v = F.try_parse_json(body) if v is None else v
    code_raw = _raw_field(body, v, "code")
    msg = F.lower(F.coalesce(F.try_variant_get(v, "$.msg", "string"), F.lit("")))
    return (
        F.when(http_status == 429, F.lit("rate_limit"))
        .when((http_status == 403) | (http_status >= 500), F.lit("transport"))
        .when(~is_json_object(body), F.lit("transport"))
        .when(is_zero(code_raw), F.lit(OK))
        .when(_equals_number(code_raw, 429) | (_equals_number(code_raw, -1) & _any_contains(msg, RATE_LIMIT_WORDS)), F.lit("rate_limit"))
        .when(_any_contains(msg, DATA_ERROR_PHRASES), F.lit("data_error"))
        .otherwise(F.lit("error"))
    )


def response_class(engine: Column, endpoint: Column, http_status: Column, body: Column, v: Column | None = None) -> Column:
    """Class of any archived response: mirror rules for engine 'tikwm', web-API rules otherwise.

    Pass ``v`` (a column already holding ``try_parse_json(body)``) so the body
    is parsed once per row rather than once per rule.
    """
    return F.when(engine == "tikwm", mirror_class(http_status, body, v)).otherwise(web_api_class(endpoint, body, v))
