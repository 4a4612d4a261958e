"""JSON helpers that stay inside the JVM.

Bodies and page states are kept as text.  ``is_json`` is the strict
validity test used everywhere a job must tell valid from broken JSON; the
other helpers read fields without failing on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\r\n"))


# Strict JSON: Spark's reader would otherwise take quotes and numbers that JSON doesn't know.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(c: Column) -> Column:
    """True when the whole text is one JSON value, repeated keys allowed; false for null.

    Readers stop at the end of the first value and ignore what follows.  So
    the text is read as the first of two array items: anything behind it
    breaks the array or adds an item.
    """
    pair = F.from_json(F.concat(F.lit("["), c, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce((F.size(pair) == 2) & (_trimmed(c) != ""), F.lit(False))


def opens_object(c: Column) -> Column:
    """True when the text starts like a JSON object."""
    return F.startswith(_trimmed(c), F.lit("{"))


def is_json_object(c: Column) -> Column:
    """True when the text is a valid JSON object."""
    return opens_object(c) & is_json(c)


def is_json_container(c: Column) -> Column:
    """True when the text is a valid JSON object or array."""
    t = _trimmed(c)
    return is_json(c) & (F.startswith(t, F.lit("{")) | F.startswith(t, F.lit("[")))


def has_key(c: Column, key: str) -> Column:
    """True when the JSON object text has ``key`` at its top level, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(c), F.lit(key)), F.lit(False))


def has_variant_key(parsed: Column, key: str) -> Column:
    """True when a parsed JSON object holds ``key`` at its top level, even with a null value."""
    return F.try_variant_get(parsed, "$['" + key.replace("'", "\\'") + "']", "variant").isNotNull()


def is_zero(raw_json: Column) -> Column:
    """True when a raw JSON value compares equal to the number 0 (0, 0.0 or false)."""
    return F.coalesce(
        raw_json.rlike(r"^-?0+(\.0*)?([eE][+-]?[0-9]+)?$") | (raw_json == "false"),
        F.lit(False),
    )


def as_bigint(c: Column) -> Column:
    """Integer text (JSON number or digit string) to bigint; anything else is null."""
    s = F.trim(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def as_bool(c: Column) -> Column:
    """JSON true/false text to boolean; anything else null."""
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))
