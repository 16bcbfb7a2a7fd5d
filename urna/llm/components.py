"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urna.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """id and class_id (the smallest id that it is connected with) for the ids in ``links`` (a, b).

    Each round gives an id the smallest class among its neighbours and then
    that class's own class, so chains shorten by half.  Minima are combined before
    the shuffle, which keeps ids with very many links cheap.  Rounds are
    written as tables and end when no class changes.
    """
    both = links.select("a", "b").where("a <> b").distinct()
    both = stored(both.union(both.select("b", "a")), "links")
    classes = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("class_id")), "classes")
    while True:
        reached = both.join(classes.select(F.col("id").alias("b"), "class_id"), "b").groupBy(F.col("a").alias("id"))
        near = classes.join(reached.agg(F.min("class_id").alias("_near")), "id").select(
            "id", F.col("class_id").alias("_was"), F.least("class_id", "_near").alias("_to")
        )
        onward = classes.select(F.col("id").alias("_to"), F.col("class_id").alias("_next"))
        moved = stored(near.join(onward, "_to", "left").select("id", F.least("_to", F.coalesce("_next", "_to")).alias("class_id"), "_was"), "classes")
        classes = moved.select("id", "class_id")
        if moved.where("class_id <> _was").isEmpty():
            return classes
