"""String expressions with the exact semantics the shaping rules need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a general Unicode strip removes it: White_Space plus the
# four information separators U+001C..U+001F.
_STRIP = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(c, F.lit(_STRIP), F.lit(""))


def strip_leading(c: Column, ch: str) -> Column:
    """Remove every leading occurrence of one character."""
    return F.regexp_replace(c, F.lit("^\\Q" + ch + "\\E+"), F.lit(""))


def keep_chars(c: Column, allowed_class: str) -> Column:
    """Keep only characters matched by a regex character class body, e.g. ``\\p{L}\\p{N}``."""
    return F.regexp_replace(c, F.lit("[^" + allowed_class + "]"), F.lit(""))


def safe_file_part(c: Column) -> Column:
    """File-name part: strip, delete < > : " \\ | ? *, and turn slash and space into '_'."""
    s = strip(c)
    s = F.regexp_replace(s, F.lit(r'[<>:"\\|?*]'), F.lit(""))
    return F.translate(s, "/ ", "__")


def is_ascii_digits(c: Column) -> Column:
    """True for a non-empty run of ASCII digits."""
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))
