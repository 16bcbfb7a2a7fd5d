"""Projecting a half-loaded count to its full result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.plans.electorate import DEFAULT_PATCH_SOURCE, DEFAULT_PATCH_TARGET, patched_roster
from urna.plans.results import PLACE_KEY, Results


def missing_weights(units: DataFrame) -> DataFrame:
    """``weight`` per office and circuit: how many electors of missing tables each reported elector stands for.

    ``units`` has the ``electores`` of all tables and those ``contados`` of reported ones.  Missing
    electors go to the reported ones of their circuit; if it has none, of its section; else of its province.
    """
    out = units.withColumns({"_left": F.col("electores") - F.col("contados"), "weight": F.lit(0.0)})
    for depth in (3, 2, 1):
        area = Window.partitionBy("cargo_id", *PLACE_KEY[:depth])
        out = out.withColumns({"_here": F.sum("contados").over(area), "_missing": F.sum("_left").over(area)})
        taken = F.col("_here") > 0
        out = out.withColumns(
            {
                "weight": F.col("weight") + F.when(taken, F.col("_missing") / F.col("_here")).otherwise(0.0),
                "_left": F.when(taken, 0).otherwise(F.col("_left")),
            }
        )
    return out.drop("_left", "_here", "_missing")


def projected_rows(fact: DataFrame, roster: DataFrame) -> DataFrame:
    """The votes of one election (``fact``) projected to all tables of its ``roster``."""
    table, office = [*PLACE_KEY, "mesa_id"], ["cargo_id", "distrito_id"]
    tables = roster.select(*table, F.greatest(F.coalesce("mesa_electores", F.lit(0)), F.lit(0)).alias("e"))
    votes = fact.groupBy("cargo_id", *table, "agrupacion_id").agg(F.sum("votos_cantidad").alias("votos")).join(tables, table)
    parties = votes.groupBy("cargo_id", *PLACE_KEY, "agrupacion_id").agg(
        F.sum("votos").alias("votos"), F.sum(F.when(F.col("e") > 0, F.col("votos")).otherwise(0)).alias("_rated")
    )
    reported = votes.groupBy("cargo_id", *table).agg(F.max("e").alias("e")).groupBy("cargo_id", *PLACE_KEY)
    reported = reported.agg(F.sum("e").alias("contados"), F.count(F.lit(1)).alias("mesas_contadas"))

    # From here on there is one row per office, circuit and party at most.
    circuits = tables.groupBy(*PLACE_KEY).agg(F.sum("e").alias("electores"), F.count(F.lit(1)).alias("mesas"))
    units = reported.select(*office).distinct().join(circuits, "distrito_id").join(reported, ["cargo_id", *PLACE_KEY], "left")
    units = units.fillna(0, ["contados", "mesas_contadas"])
    sizes = units.groupBy(*office).agg(F.sum("mesas").alias("mesas"), F.sum("mesas_contadas").alias("mesas_contadas"))
    weighted = parties.join(missing_weights(units).select("cargo_id", *PLACE_KEY, "weight"), ["cargo_id", *PLACE_KEY])
    sums = weighted.groupBy(*office, "agrupacion_id").agg(
        F.sum("votos").alias("contados"), (F.sum("votos") + F.sum(F.col("_rated") * F.col("weight"))).alias("proyectados")
    )
    return sums.join(sizes, office).select(*office, "agrupacion_id", "contados", "proyectados", "mesas", "mesas_contadas")


def partial_count_projection(
    spark: SparkSession, root: str, target: Sequence = DEFAULT_PATCH_TARGET, source: Sequence = DEFAULT_PATCH_SOURCE
) -> DataFrame:
    """Votes per office, province and party of a half-loaded election, with its missing tables estimated.

    The election's own roster is as incomplete as its count, so its tables are those of ``source``.
    """
    res = Results(spark, root)
    held = [e for e in (res.election_id(*target), res.election_id(*source)) if e is not None]
    roster, election = patched_roster(res.of(held), target, source)
    return projected_rows(res.votes_of(target), roster.where(F.col("eleccion_id") == F.lit(-1 if election is None else election)))
