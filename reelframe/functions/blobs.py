"""The ``user`` blob of comment rows.

Newer exports store the commenter object as JSON; older ones hold its
Python ``repr`` (single quotes, None, True, False, backslash escapes).  JSON
blobs are read in the JVM; only blobs that start with '{' and fail as JSON
go to a vectorised Python literal parser, every other row passes it a null.
"""

from __future__ import annotations

import ast
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelframe.functions.jsonx import is_json_object

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run the literal parser.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_FIELDS = StructType([StructField("unique_id", StringType()), StructField("nickname", StringType())])


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return str(v)


def _literal_fields(blob):
    if blob is None:
        return None
    try:
        d = ast.literal_eval(blob)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(d, dict):
        return None
    return {"unique_id": _text(d.get("unique_id")), "nickname": _text(d.get("nickname"))}


@F.pandas_udf(USER_FIELDS)
def _parse_literal_blobs(blobs: pd.Series) -> pd.DataFrame:
    rows = [_literal_fields(b) for b in blobs]
    return pd.DataFrame(
        {
            "unique_id": [r["unique_id"] if r else None for r in rows],
            "nickname": [r["nickname"] if r else None for r in rows],
        }
    )


# Marked non-deterministic only so the optimizer never copies the call into a
# pushed-down filter, which would run the Python parser twice per row.
_parse_literal_blobs = _parse_literal_blobs.asNondeterministic()


def user_fields(blob: Column) -> Column:
    """Struct (unique_id, nickname) read from a user blob.

    Both are null unless the stored text starts with '{' and parses as a JSON
    object or a Python literal dict; a missing key gives null.
    """
    starts = F.coalesce(F.startswith(blob, F.lit("{")), F.lit(False))
    as_json = starts & is_json_object(blob)
    v = F.try_parse_json(blob)
    json_struct = F.struct(
        F.try_variant_get(v, "$.unique_id", "string").alias("unique_id"),
        F.try_variant_get(v, "$.nickname", "string").alias("nickname"),
    )
    literal = _parse_literal_blobs(F.when(starts & ~as_json, blob))
    return F.when(as_json, json_struct).when(starts, literal).otherwise(
        F.struct(F.lit(None).cast("string").alias("unique_id"), F.lit(None).cast("string").alias("nickname"))
    )
