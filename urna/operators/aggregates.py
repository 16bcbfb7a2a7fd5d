"""Grouped aggregations: modes, first non-null values, medians, summaries, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Most frequent non-null ``value`` per key, ties to the smallest value.

    Two aggregations: counts per (key, value) are combined map-side first,
    so a key holding a large share of the rows costs one small row per task.
    """
    out = out or value
    w = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(w.alias("__n"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v"))).alias(out)
    )


def first_non_null(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each column separately, its non-null value on the first row by ``order``."""
    o = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in cols]
    )


def group_median(df: DataFrame, keys: Sequence[str], col: str, out: str = "median") -> DataFrame:
    """Exact median, interpolated halfway for even counts."""
    return df.groupBy(*keys).agg(F.median(col).alias(out))


def describe_by_group(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of ``col``."""
    c = F.col(col)
    return df.where(c.isNotNull()).groupBy(*keys).agg(
        F.count(c).alias("count"),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("std"),
        F.min(c).alias("min"),
        F.percentile(c, 0.25).alias("p25"),
        F.percentile(c, 0.5).alias("p50"),
        F.percentile(c, 0.75).alias("p75"),
        F.max(c).alias("max"),
    )


def distinct_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values of every column per group, in long form (columna, distinct)."""
    cols = [c for c in (cols or df.columns) if c not in keys]
    wide = df.groupBy(*keys).agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    return unpivot_counts(wide, keys, cols, "distinct")


def unpivot_counts(wide: DataFrame, keys: Sequence[str], cols: Sequence[str], value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).cast("bigint").alias(value)) for c in cols])
    return wide.select(*keys, F.inline(pairs))


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """0-based bin of ``value`` over ``edges``: half-open bins, the last one closed; null outside."""
    n = len(edges) - 1
    out = F.lit(None).cast("int")
    for b in reversed(range(n)):
        lo, hi = float(edges[b]), float(edges[b + 1])
        upper = value <= F.lit(hi) if b == n - 1 else value < F.lit(hi)
        out = F.when((value >= F.lit(lo)) & upper, F.lit(b)).otherwise(out)
    return out


def histogram(df: DataFrame, col: str, edges: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Counts per bin and group, with empty bins as 0 and values outside dropped."""
    n = len(edges) - 1
    lows = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    highs = F.array(*[F.lit(float(e)) for e in edges[1:]])
    binned = df.select(*by, bin_index(F.col(col), edges).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin")
    if by:
        grid = binned.select(*by).distinct().select(*by, all_bins)
    else:
        grid = df.sparkSession.range(1).select(all_bins)
    return grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        F.element_at(lows, F.col("bin") + 1).alias("lower"),
        F.element_at(highs, F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def completeness(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Non-null count per column and group, relative to the largest such count in the group."""
    cols = [c for c in (cols or df.columns) if c not in keys]
    wide = df.groupBy(*keys).agg(*[F.count(F.col(c)).alias(c) for c in cols])
    longf = unpivot_counts(wide, keys, cols, "non_null")
    top = F.max("non_null").over(Window.partitionBy(*keys))
    return longf.withColumn("completeness", F.try_divide(F.col("non_null").cast("double"), top))
