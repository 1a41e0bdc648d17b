"""Distributions behind plots: equal-width histograms and Gaussian densities.

Both reduce the data to small per-group summaries with ordinary aggregates;
nothing collects a group's raw values into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.numeric import is_finite

# exp(-z*z/2) underflows to exactly 0.0 in double precision beyond |z| ~ 38.6,
# so kernel terms farther than this many bandwidths contribute nothing.
KERNEL_REACH = 40.0


def equal_width_histogram(df: DataFrame, value_col: str, bins: int = 30,
                          group: Sequence[str] = ()) -> DataFrame:
    """Counts per (group..., bin) over bins shared by all groups.

    ``width = (max - min) / (bins - 1)`` and ``bin = ceil((x - min) / width - 0.5)``,
    so bin ``b`` is centred on ``min + b * width``. A constant column gives one
    bin 0. Null values are dropped. Only bins holding rows are returned.
    """
    vals = df.select(*group, F.col(value_col).cast("double").alias("_x")).where(
        F.col("_x").isNotNull())
    # two scalars reach the driver; the binning itself stays distributed
    lo, hi = vals.agg(F.min("_x"), F.max("_x")).first()
    if lo is None:
        return vals.select(*group, F.lit(0).alias("bin"), F.lit(0.0).alias("center"),
                           F.lit(0).cast("bigint").alias("count")).limit(0)
    width = (hi - lo) / (bins - 1)
    b = F.ceil((F.col("_x") - F.lit(lo)) / F.lit(width) - 0.5) if width > 0 else F.lit(0)
    out = vals.withColumn("bin", b.cast("int")).groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("count"))
    return out.select(*group, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("center"),
                      "count")


def _quantile_from_counts(counts: DataFrame, group: Sequence[str], value: str, weight: str,
                          probs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated quantiles (position (m-1)p) from value counts.

    Works on (group, distinct value, count) rows: cumulative counts locate the
    order statistics, so memory grows with distinct values, not rows.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    c = counts.withColumn("_cum", F.sum(weight).over(w)).withColumn("_start", F.col("_cum") - F.col(weight))
    c = c.withColumn("_m", F.sum(weight).over(Window.partitionBy(*group)))
    cols = []
    for i, p in enumerate(probs):
        pos = (F.col("_m") - 1) * F.lit(p)
        lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
        frac = pos - lo_idx
        # value at 0-based order statistic k: rows with _start <= k < _cum
        at_lo = F.when((F.col("_start") <= lo_idx) & (lo_idx < F.col("_cum")), F.col(value))
        at_hi = F.when((F.col("_start") <= hi_idx) & (hi_idx < F.col("_cum")), F.col(value))
        cols += [F.max(at_lo).alias(f"_lo{i}"), F.max(at_hi).alias(f"_hi{i}"), F.max(frac).alias(f"_f{i}")]
    agg = c.groupBy(*group).agg(*cols)
    return agg.select(*group, *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(f"q{i}")
        for i in range(len(probs))])


def gaussian_density(df: DataFrame, value_col: str, group: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on ``points`` equally spaced points.

    The grid spans the smallest to the largest finite value over all groups.
    Bandwidth per group is ``0.9 * min(sd, IQR / 1.34) * m^(-1/5)`` (falling
    back to sd, then 1, when that is 0). Values are first reduced to counts per
    distinct value; each distinct value then adds its kernel to the grid points
    within ``KERNEL_REACH`` bandwidths (farther terms are exactly 0 in double
    precision), so the work is bounded by distinct values times grid points.
    """
    vals = df.select(F.col(group).alias("_g"), F.col(value_col).cast("double").alias("_v"))
    vals = vals.where(F.col("_v").isNotNull() & is_finite("_v"))
    counts = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).cast("double").alias("_c"))
    stats = counts.groupBy("_g").agg(
        F.sum("_c").alias("_m"),
        F.sum(F.col("_c") * F.col("_v")).alias("_s1"),
        F.sum(F.col("_c") * F.col("_v") * F.col("_v")).alias("_s2"))
    # sample sd from a second pass around the mean, for numerical stability
    mean = stats.select("_g", (F.col("_s1") / F.col("_m")).alias("_mean"), "_m")
    dev = counts.join(mean, "_g").groupBy("_g", "_m").agg(
        F.sum(F.col("_c") * (F.col("_v") - F.col("_mean")) ** 2).alias("_ss"))
    sd = dev.select("_g", "_m", F.coalesce(F.sqrt(F.try_divide("_ss", F.col("_m") - 1)), F.lit(0.0)).alias("_sd"))
    quart = _quantile_from_counts(counts, ["_g"], "_v", "_c", [0.25, 0.75])
    bw = sd.join(quart, "_g").withColumn("_iqr", F.col("q1") - F.col("q0"))
    lo = F.least(F.col("_sd"), F.col("_iqr") / 1.34)
    h = F.lit(0.9) * lo * F.pow(F.col("_m"), F.lit(-0.2))
    bw = bw.withColumn("_h", F.when(h > 0, h).when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0)))
    lo_v, hi_v = counts.agg(F.min("_v"), F.max("_v")).first()
    if lo_v is None:
        return vals.select(F.col("_g").alias(group), F.lit(0).alias("point"), F.lit(0.0).alias("x"),
                           F.lit(0.0).alias("density")).limit(0)
    step_v = (hi_v - lo_v) / (points - 1)
    params = bw.select("_g", "_m", "_h").withColumn("_lo", F.lit(lo_v)).withColumn(
        "_step", F.lit(step_v))
    c = counts.join(params, "_g")
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.when(F.col("_step") > 0, F.greatest(
        F.lit(0), F.ceil((F.col("_v") - reach - F.col("_lo")) / F.col("_step")))).otherwise(0)
    last = F.when(F.col("_step") > 0, F.least(
        F.lit(points - 1), F.floor((F.col("_v") + reach - F.col("_lo")) / F.col("_step")))).otherwise(
        points - 1)
    c = c.withColumn("point", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    x = F.col("_lo") + F.col("point") * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    contrib = F.col("_c") * F.exp(-(z * z) / 2)
    sums = c.groupBy("_g", "point").agg(F.sum(contrib).alias("_k"))
    grid = params.select("_g", "_m", "_h", "_lo", "_step",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(sums, ["_g", "point"], "left")
    norm = F.col("_m") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(F.col("_g").alias(group), F.col("point").cast("int").alias("point"),
                      (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
                      (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"))
