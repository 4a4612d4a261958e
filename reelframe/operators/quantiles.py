"""Exact statistics from value counts, scaling with the data.

The input is reduced once to (group, value, count) rows, a distributed
aggregate that is checkpointed because every statistic below reads it.
Count, mean, sample deviation (two passes over the counts), minimum and
maximum come from that table.  Exact quantiles do not use Spark's
``percentile``, whose final task holds every distinct value of a group:
the counts are grouped into value buckets, bucket sums give each bucket's
rank range, and only the few buckets that hold a wanted rank are walked in
value order.  Quantiles interpolate linearly between the order statistics
at position p * (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of |value|; about 64 * 64 * 2 buckets cover all doubles.
_BUCKETS_PER_OCTAVE = 64


def _bucket(v):
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(_BUCKETS_PER_OCTAVE))
    return (F.signum(v) * mag).cast("long")


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, _v, _c): how often each non-null value occurs per group, checkpointed."""
    vals = df.select(group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    return vals.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True)


def moments(counts: DataFrame, group: str) -> DataFrame:
    """(group, n, mean, std, min, max) from value counts; std is the sample deviation."""
    first = counts.groupBy(group).agg(
        F.sum("_c").alias("n"),
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    spread = counts.join(first.select(group, "mean", "n"), group).groupBy(group).agg(
        F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("mean"), 2)).alias("_ss"), F.first("n").alias("_n")
    )
    std = F.when(F.col("_n") >= 2, F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
    return first.join(spread.select(group, std.alias("std")), group).select(group, "n", "mean", "std", "min", "max")


def quantiles_from_counts(counts: DataFrame, group: str, probs: Sequence[float]) -> DataFrame:
    """Rows (group, p, q) for each group and each p in ``probs``."""
    counts = counts.withColumn("_bk", _bucket(F.col("_v")))
    per_bucket = counts.groupBy(group, "_bk").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_boff", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    totals = per_bucket.groupBy(group).agg(F.sum("_bc").alias("_n"))

    wanted = totals.select(group, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    wanted = wanted.withColumn("_pos", F.col("p") * (F.col("_n") - 1)).select(
        F.col(group).alias("_wg"),
        "p",
        "_pos",
        F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))).alias("_k"),
    )
    hit = per_bucket.join(
        wanted,
        (F.col(group) == F.col("_wg")) & (F.col("_k") >= F.col("_boff")) & (F.col("_k") < F.col("_boff") + F.col("_bc")),
    ).select(group, "_bk", "_boff", "p", "_pos", "_k")

    needed = hit.select(group, "_bk", "_boff").distinct()
    inside = Window.partitionBy(group, "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    walked = (
        counts.join(needed, [group, "_bk"])
        .withColumn("_end", F.col("_boff") + F.sum("_c").over(inside))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )
    picked = walked.join(hit.select(group, "_bk", "p", "_pos", "_k"), [group, "_bk"]).where(
        (F.col("_k") >= F.col("_start")) & (F.col("_k") < F.col("_end"))
    )
    at = picked.groupBy(group, "p", "_pos").agg(F.min_by("_v", "_k").alias("_lo_v"), F.max_by("_v", "_k").alias("_hi_v"))
    frac = F.col("_pos") - F.floor("_pos")
    return at.select(group, "p", (F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * frac).alias("q"))


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Rows (group, p, q) for each group with values and each p in ``probs``."""
    return quantiles_from_counts(value_counts(df, group, value), group, probs)
