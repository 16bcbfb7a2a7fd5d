"""Places of rows in a global order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urna.llm.store import stored

_IN_PARTITION = (1 << 33) - 1


def numbered(df: DataFrame, order: list[str], name: str = "at") -> DataFrame:
    """``df`` with ``name``, each row's place from 0 in ``order``; nulls come first.

    Rows are sorted in ranges that are written as a table, so a range keeps its
    rows when an executor is lost.  Rows that tie in ``order`` get places of their own.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(
        ordered.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PARTITION))}), "ranges"
    )
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    # One row a range, as many as there are shuffle partitions.
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    placed = ranges.join(F.broadcast(before), "_range")
    return placed.select(*df.columns, (F.col("_before") + F.col("_row")).alias(name))
