"""General table operators used by the election jobs, as DataFrame to DataFrame functions.

Column names are parameters.  Everything is native Spark; nothing gathers a
group or a table on one task.  Global orderings (dense ids, running sums,
exact quantiles) use a range-partitioned sort plus a small table of
per-partition offsets instead of a window without a partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urna.functions.numbers import round_half_even
from urna.operators.joins import join_null_safe


def _map(mapping: Mapping) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def recode_strict(df: DataFrame, col: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Map the values of ``col``; values without an entry become null."""
    return df.withColumn(out or col, F.try_element_at(_map(mapping), F.col(col)))


def recode_lenient(df: DataFrame, col: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Replace whole values of ``col`` that have an entry; other values are kept."""
    return df.withColumn(out or col, F.coalesce(F.try_element_at(_map(mapping), F.col(col)), F.col(col)))


def _global_position(df: DataFrame, order: Sequence[Column], name: str, weight: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (or the running sum of ``weight``).

    Rows are range partitioned and sorted by ``order``; each partition counts
    (or sums) its rows, and the offsets of the few partitions are added back
    through a broadcast join.  Rows tied on ``order`` get distinct positions.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    part = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.lit(1) if weight is None else F.col(weight)
    local = part.withColumn("_local", F.sum(step).over(w))
    sizes = part.groupBy("_part").agg(F.sum(step).alias("_size"))
    prev = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(prev), F.lit(0))).select("_part", "_offset")
    return local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_part", "_local", "_offset"
    )


def surrogate_key(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Add a dense 0-based id ``name`` over the distinct values of ``cols`` in ascending order.

    Rows with a null in ``cols`` get a null id.
    """
    keys = df.select(*cols).dropna().distinct()
    ids = _global_position(keys, [F.col(c) for c in cols], "_pos").select(
        *cols, (F.col("_pos") - 1).cast("long").alias(name)
    )
    return df.join(ids, list(cols), "left")


def running_percent(df: DataFrame, order: Sequence[Column], value: str, out: str = "cum_pct") -> DataFrame:
    """Running percentage of ``value`` over the whole table in ``order``; the total is the table's sum."""
    total = df.agg(F.sum(value)).first()[0]
    ran = _global_position(df, order, "_run", weight=value)
    return ran.withColumn(out, F.try_divide(F.col("_run") * F.lit(100.0), F.lit(total).cast("double"))).drop("_run")


def cumulative_percent(
    df: DataFrame, keys: Sequence[str], value: str, k: int = 3, order: Sequence[Column] | None = None
) -> DataFrame:
    """Top ``k`` rows of each group of ``keys``, then a running percentage over that subset only."""
    top = top_k_per_group(df, keys, value, k)
    order = order or [*[F.col(c) for c in keys], F.col("rank")]
    return running_percent(top, order, value)


def filter_above_quantile(df: DataFrame, col: str, q: float) -> DataFrame:
    """Rows whose ``col`` is strictly above the exact interpolated ``q`` quantile of the column.

    The two order statistics around ``q * (n - 1)`` are found by a distributed
    ranking, so no task holds the whole column.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    n = vals.count()
    if n == 0:
        return df.limit(0)
    h = q * (n - 1)
    lo, hi = int(h), min(int(h) + 1, n - 1)
    ranked = _global_position(vals, [F.col("_v")], "_pos")
    got = dict(ranked.where(F.col("_pos").isin(lo + 1, hi + 1)).select("_pos", "_v").collect())
    cut = got[lo + 1] + (h - lo) * (got[hi + 1] - got[lo + 1])
    return df.where(F.col(col) > F.lit(cut))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], value: str, k: int, tiebreak: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """At most ``k`` largest rows of ``value`` per group, with a 1-based ``rank``; ties add no rows.

    A ``row_number() <= k`` filter lets Spark limit each group before the
    shuffle, so a large group is cut map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last(), *[F.col(c) for c in tiebreak])
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def pareto_cut(df: DataFrame, by: Sequence[str], value: str, fraction: float = 0.9, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Largest rows of each group while their running sum stays within ``fraction`` of the group total.

    The row whose running sum crosses the bound is left out, so a group can
    give no rows.  Adds ``running_share``.
    """
    order = [F.col(value).desc(), *[F.col(c) for c in tiebreak]]
    running = F.sum(value).over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    out = df.withColumn("_running", running).join(totals, list(by))
    kept = out.where(F.col("_running") <= F.lit(fraction) * F.col("_total"))
    return kept.withColumn("running_share", F.try_divide(F.col("_running").cast("double"), F.col("_total"))).drop("_running", "_total")


def vote_share(df: DataFrame, partition: Sequence[str], value: str, out: str = "share") -> DataFrame:
    """``value`` over the sum of ``value`` in its group (null when that sum is 0).

    Totals come from a partial aggregation joined back, so a hot group is summed map-side.
    """
    totals = df.groupBy(*partition).agg(F.sum(value).alias("_total"))
    return (
        df.join(totals, list(partition), "left")
        .withColumn(out, F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double")))
        .drop("_total")
    )


def ratio_to_median(df: DataFrame, partition: Sequence[str], col: str, digits: int = 2, out: str = "ratio") -> DataFrame:
    """``col`` over the median of ``col`` in its group, rounded to ``digits`` with halves to even; adds ``median``."""
    j = df.withColumn("median", F.median(col).over(Window.partitionBy(*partition)).cast("double"))
    return j.withColumn(out, round_half_even(F.try_divide(F.col(col).cast("double"), F.col("median")), digits))


def lump_rest(
    df: DataFrame,
    group: Sequence[str],
    key: Sequence[str],
    name: str,
    value: str,
    n: int = 10,
    label: str = "Resto",
) -> DataFrame:
    """Keep ``name`` for the ``n`` keys with the largest totals per group; other rows get ``label``.

    The key columns are kept, so relabelled rows stay apart.
    """
    totals = df.groupBy(*group, *key).agg(F.sum(value).alias("_t"))
    top = top_k_per_group(totals, group, "_t", n, tiebreak=list(key)).select(*group, *key, F.lit(True).alias("_top"))
    j = join_null_safe(df, top, [*group, *key], "left")
    return j.withColumn(name, F.when(F.col("_top"), F.col(name)).otherwise(F.lit(label))).drop("_top")


def _pivot_values(df: DataFrame, column: str, values: Sequence | None) -> list:
    if values is not None:
        return list(values)
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    return sorted(r[0] for r in distinct.collect())


def pivot_sum(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """One column per value of ``column`` holding the sum of ``value``; absent cells are null."""
    return df.groupBy(*index).pivot(column, _pivot_values(df, column, values)).agg(F.sum(value))


def pivot_composite(
    df: DataFrame, index: Sequence[str], columns: Sequence[str], value: str, sep: str = "-", agg: str = "sum"
) -> DataFrame:
    """Pivot on several keys joined by ``sep`` (observed combinations only), such as ``GRAL15n-PR-PRO``."""
    keyed = df.withColumn("_pivot", F.concat_ws(sep, *columns))
    vals = _pivot_values(keyed, "_pivot", None)
    return keyed.groupBy(*index).pivot("_pivot", vals).agg(getattr(F, agg)(value))


def reduce_across(df: DataFrame, cols: Sequence[str], fn: str, out: str) -> DataFrame:
    """Null-skipping ``count``, ``sum``, ``mean`` or ``max`` across columns of each row."""
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    exprs = {
        "count": F.size(arr),
        "sum": F.when(F.size(arr) > 0, total),
        "mean": F.when(F.size(arr) > 0, total / F.size(arr)),
        "max": F.array_max(arr),
    }
    return df.withColumn(out, exprs[fn])


def patch_partition(df: DataFrame, col: str, source, target) -> DataFrame:
    """Replace the rows of ``target`` in ``col`` by a copy of the rows of ``source`` relabelled as ``target``."""
    kept = df.where(~F.col(col).eqNullSafe(F.lit(target)))
    copy = df.where(F.col(col) == F.lit(source)).withColumn(col, F.lit(target).cast(df.schema[col].dataType))
    return kept.unionByName(copy)


def align_to_roster(
    votes: DataFrame, roster: DataFrame, keys: Sequence[str], scope: str, scope_value, value: str
) -> DataFrame:
    """Within ``scope == scope_value``, keep only roster tables: votes of unknown tables drop out and
    tables without votes stay as rows with null ``value``.  Other scopes pass through unchanged.
    """
    inside = F.col(scope) == F.lit(scope_value)
    v = votes.withColumn(value, F.coalesce(F.col(value), F.lit(0)))
    r = roster.where(inside).select(*keys).distinct()
    aligned = r.join(v.where(inside), list(keys), "left")
    return v.where(~inside).unionByName(aligned, allowMissingColumns=True)


def weighted_crosswalk(
    votes: DataFrame, bridge: DataFrame, on: Sequence[str], source: Sequence[str], target: str, weight: str
) -> DataFrame:
    """Map each ``source`` to the ``target`` holding most of its ``weight`` (ties: smallest target)."""
    w = votes.join(bridge, list(on)).groupBy(*source, target).agg(F.sum(weight).alias("_w"))
    best = F.min_by(F.col(target), F.struct((-F.col("_w")).alias("w"), F.col(target).alias("t")))
    return w.groupBy(*source).agg(best.alias(target), F.sum("_w").alias(f"{weight}_total"))


def reaggregate_by_crosswalk(
    df: DataFrame,
    crosswalk: DataFrame,
    source: Sequence[str],
    target: str,
    group: Sequence[str],
    value: str,
    fallback: str,
) -> DataFrame:
    """Move ``value`` from ``source`` units to their ``target``; unmatched units go to ``fallback``."""
    j = df.join(crosswalk.select(*source, target), list(source), "left")
    j = j.withColumn(target, F.coalesce(F.col(target), F.lit(fallback)))
    return j.groupBy(*group, target).agg(F.sum(value).alias(value))


def pivot_measures(
    df: DataFrame, index: Sequence[str], column: str, measures: Sequence[str], values: Sequence | None = None, agg: str = "avg"
) -> DataFrame:
    """Pivot several measures at once, one column per value and measure (``<value>_<measure>``); mean by default."""
    fn = getattr(F, agg)
    return df.groupBy(*index).pivot(column, _pivot_values(df, column, values)).agg(*[fn(m).alias(m) for m in measures])


def transpose_summary(df: DataFrame, index: str, name: str = "column") -> DataFrame:
    """Swap the axes of a small aggregated table: its rows become columns named by ``index``."""
    cols = [c for c in df.columns if c != index]
    longf = df.select(F.col(index).cast("string").alias(index), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        index, cols, name, "_value"
    )
    return longf.groupBy(name).pivot(index, _pivot_values(longf, index, None)).agg(F.first("_value"))


def top_keys(df: DataFrame, keys: Sequence[str], value: str, n: int) -> DataFrame:
    """The ``n`` keys with the largest total of ``value`` (ties: smaller keys), with a 1-based ``rank``.

    Totals are a partial aggregation; ``orderBy().limit(n)`` keeps only ``n`` rows per task.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias(value))
    top = totals.orderBy(F.col(value).desc_nulls_last(), *[F.col(k).asc() for k in keys]).limit(n)
    w = Window.orderBy(F.col(value).desc_nulls_last(), *[F.col(k).asc() for k in keys])
    return top.withColumn("rank", F.row_number().over(w))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null on every row, found with one aggregation row of counts."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return df.select(*[F.col(f"`{c}`") for c in df.columns if counts[c] > 0])
