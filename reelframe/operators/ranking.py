"""Ranking inside groups that may be very large.

A plain ``row_number`` over ``partitionBy(group)`` sends a whole group to
one task, which fails when one author or video holds a third of all rows.
``rank_in_groups`` splits each group into blocks that follow the sort order
(a file, a day, a page), counts rows per block, turns the counts into
offsets with a window over the small block table, and ranks rows only
inside their block.  The result equals a global ``row_number`` per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(
    df: DataFrame,
    groups: Sequence[str],
    block: Sequence[tuple[Column, str]],
    order: Sequence[Column],
    rank_col: str = "rank",
    limit: int | Column | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in its group by ``order``.

    ``block`` lists (expression, direction) pairs, direction being a
    ``Column`` sort method name such as ``"asc"`` or ``"desc_nulls_last"``.
    It must coarsen ``order``: sorting by ``order`` also sorts by ``block``.  With ``limit`` (a number, or a
    column constant within each group, null for no limit) only ranks up to it are kept, and
    blocks that start beyond it are dropped before any row is ranked.
    """
    block_names = [f"_blk{i}" for i in range(len(block))]
    with_block = df.select("*", *[b.alias(n) for (b, _), n in zip(block, block_names)])
    block_order = [getattr(F.col(n), d)() for (_, d), n in zip(block, block_names)]

    counts = with_block.groupBy(*groups, *block_names).agg(F.count(F.lit(1)).alias("_blk_rows"))
    before = Window.partitionBy(*groups).orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, *block_names, F.coalesce(F.sum("_blk_rows").over(before), F.lit(0)).alias("_blk_offset")
    )
    # Null-safe keys: a null group or block (for example no upload time) is a block like any other.
    keys = [*groups, *block_names]
    offsets = offsets.select(*[F.col(k).alias("_o" + k) for k in keys], "_blk_offset")
    cond = [F.col(k).eqNullSafe(F.col("_o" + k)) for k in keys]
    joined = with_block.join(offsets, cond, "inner").drop(*["_o" + k for k in keys])
    if limit is not None:
        limit = limit if isinstance(limit, Column) else F.lit(limit)
        joined = joined.where(limit.isNull() | (F.col("_blk_offset") < limit))
    inside = Window.partitionBy(*groups, *block_names).orderBy(*order)
    ranked = joined.withColumn(rank_col, (F.col("_blk_offset") + F.row_number().over(inside)).cast("int"))
    if limit is not None:
        ranked = ranked.where(limit.isNull() | (F.col(rank_col) <= limit))
    return ranked.drop(*block_names, "_blk_offset")


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows per group for a small literal ``n``.

    Spark plans ``row_number() <= n`` as a window group limit that keeps at
    most ``n`` rows per group on the map side before the shuffle, so large
    groups cost no more than small ones.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
