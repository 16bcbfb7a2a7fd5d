"""Multi-level rollups computed from the finest level.

The finest grouping is aggregated once from the large input; every coarser
level re-aggregates that small result, so the big table is shuffled once
(Spark reuses the exchange) instead of once per level or ``Expand``-ed
into one copy per level before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rollup_levels(
    finest: DataFrame,
    levels: Sequence[tuple[str, Sequence[str]]],
    all_keys: Sequence[str],
    sums: Sequence[str],
    counts_as_sums: Sequence[str] = (),
    level_col: str = "level",
    emit: Sequence[str] | None = None,
) -> DataFrame:
    """Union of ``finest`` regrouped at each level, finer keys set to null.

    ``levels`` lists (name, keys) pairs; the first must be the keys of
    ``finest``.  Each column in ``sums`` is summed again at coarser levels
    (an all-null group stays null).  ``emit`` restricts the output to some levels.
    """
    types = dict(finest.dtypes)
    out = None
    for i, (name, keys) in enumerate(levels):
        if emit is not None and name not in emit:
            continue
        if i == 0:
            part = finest
        else:
            part = finest.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in [*sums, *counts_as_sums]])
        part = part.select(
            F.lit(name).alias(level_col),
            *[F.col(k) if k in keys else F.lit(None).cast(types[k]).alias(k) for k in all_keys],
            *[F.col(c).cast(types[c]).alias(c) for c in [*sums, *counts_as_sums]],
        )
        out = part if out is None else out.unionByName(part)
    return out
