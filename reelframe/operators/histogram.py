"""Equal-width histograms over the observed range, one per group.

Bins follow NumPy: ``bins`` equal bins between the minimum and the maximum
of the non-null values, a value on an inner edge counts in the upper bin,
the maximum counts in the last bin, and a constant column spans its value
plus and minus 0.5.  Every bin is emitted, empty ones with 0.

One scan: the input is reduced to counts per distinct value (checkpointed,
as both the range and the bin counts read it); the range per group is a
tiny table joined back (one row per group), and bin counts are sums of
value counts, so skew in the input does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    groups: Sequence[str] = (),
    log10: bool = False,
) -> DataFrame:
    """Columns ``*groups, bin, lo, hi, n``.

    With ``log10`` the values are binned in log10 space (they must be
    positive) and ``lo``/``hi`` are reported as powers of ten.
    """
    keep = list(groups)
    # A constant key stands in for "no grouping" so the range table always joins by key.
    groups = keep or ["_all"]
    v = F.col(value).cast("double")
    base = df if keep else df.withColumn("_all", F.lit(1))
    vals = base.select(*groups, (F.log10(v) if log10 else v).alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True)

    ranges = vals.groupBy(*groups).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    ranges = ranges.select(
        *groups,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )

    def edge(i):
        return F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    located = vals.join(ranges, groups, "inner")
    raw_idx = F.floor((F.col("_v") - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo"))).cast("int") + 1
    located = located.select(*groups, "_v", "_c", "_lo", "_hi", F.least(F.greatest(raw_idx, F.lit(1)), F.lit(bins)).alias("_b"))
    # Correct floating-point misplacement against the reported edges.
    b = F.col("_b")
    fixed = (
        F.when((b > 1) & (F.col("_v") < edge(b - 1)), b - 1)
        .when((b < bins) & (F.col("_v") >= edge(b)), b + 1)
        .otherwise(b)
    )
    counts = located.select(*groups, "_c", fixed.alias("bin")).groupBy(*groups, "bin").agg(F.sum("_c").alias("n"))

    grid = ranges.select(*groups, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        *groups,
        "bin",
        edge(F.col("bin") - 1).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(edge(F.col("bin"))).alias("hi"),
    )
    if log10:
        grid = grid.select(*groups, "bin", F.pow(10.0, "lo").alias("lo"), F.pow(10.0, "hi").alias("hi"))
    out = grid.join(counts, [*groups, "bin"], "left").select(
        *keep, F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    return out
