"""Keep-first deduplication.

"First" follows explicit order columns (file name then line number for
exports), never the arbitrary row that ``dropDuplicates`` would keep.  The
choice is an aggregate (``min_by``) rather than a window, so Spark combines
partial results map-side and a key that holds a third of all rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    keep_null_keys: bool = False,
) -> DataFrame:
    """One row per key, the smallest by ``order``.

    Table mode (default): rows whose key is null collapse into one row, like
    any other key.  Feed mode (``keep_null_keys``): every row with a null key
    is kept as it is.
    """
    cols = df.columns
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])

    def pick(frame: DataFrame) -> DataFrame:
        return (
            frame.groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_first"))
            .select("_first.*")
        )

    if not keep_null_keys:
        return pick(df)
    some_null = F.lit(False)
    for k in keys:
        some_null = some_null | F.col(k).isNull()
    return pick(df.where(~some_null)).unionByName(df.where(some_null))
