"""Jobs on whole polygons: circuits laid over departments, and map layers cut into web tiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.codes import circuit_code
from urna.operators.geometry import merge_parts
from urna.operators.overlay import overlaps, tiles
from urna.plans import maps
from urna.plans.results import Results
from urna.session import output_path
from urna.sources.sinks import write_parquet
from urna.sources.tables import read_table

ZOOMS = range(11)


def _spread(shapes: DataFrame, *keys: str) -> DataFrame:
    """Boundary tables are small files, but cutting polygons is work for all tasks."""
    return shapes.repartition(max(1, shapes.sparkSession.sparkContext.defaultParallelism), *keys)


def circuit_department_overlay(spark: SparkSession, root: str) -> DataFrame:
    """How much of each circuit lies in each department, by their polygons.

    ``area`` is in square degrees and ``share`` is its part of the circuit.
    ``declarado`` tells whether a boundary row of the circuit names that
    department, so rows with a large share and false, or a small share and true, need a look.
    """
    keys = ["in1_prov", "circuito_id"]
    rows = read_table(spark, root, "circuit_shapes").withColumn("circuito_id", circuit_code("circuito"))
    named = rows.groupBy(*keys).agg(F.collect_set("in1_dpto").alias("named"))
    circuits = merge_parts(rows, keys).join(named, keys)
    departments = read_table(spark, root, "area_shapes").where("nivel = 'departamento'").select(F.col("in1").alias("in1_dpto"), "geometry")
    found = overlaps(_spread(circuits, *keys), departments)
    return found.select(
        *keys,
        "in1_dpto",
        "area",
        (F.col("area") / F.col("whole_area")).alias("share"),
        F.array_contains("named", F.col("in1_dpto")).alias("declarado"),
    )


def map_tile_export(spark: SparkSession, root: str, zooms: Sequence[int] = ZOOMS, out: str | None = None) -> DataFrame:
    """Cut the province, department and circuit share layers into web map tiles.

    Writes one row per level, zoom, tile and area, in one folder per level and
    zoom and sorted by tile: the area's polygon clipped to the tile, and its vote
    shares.  Tiles of an earlier run are replaced.  Returns what was
    written without polygons and shares: ``cobertura`` is the covered fraction
    of the tile, ``propiedades`` the area's number of shares.
    """
    res = Results(spark, root)
    areas = res.table("area_shapes")
    circuits = res.table("circuit_shapes").withColumn("in1", F.concat("in1_prov", circuit_code("circuito")))
    layers = maps.share_layers(res)
    levels = [
        ("provincia", layers["provincia"], areas.where("nivel = 'provincia'")),
        ("departamento", layers["departamento"], areas.where("nivel = 'departamento'")),
        ("circuito", layers["circuito"], circuits),
    ]
    share = F.struct("eleccion_tag", "cargo_tag", "fuerza", "votos", "share")
    shares = reduce(
        DataFrame.union,
        [layer.groupBy("in1").agg(F.sort_array(F.collect_set(share)).alias("shares")).select(F.lit(nivel).alias("nivel"), "*") for nivel, layer, _ in levels],
    )
    shapes = reduce(DataFrame.union, [merge_parts(s, ["in1"]).select(F.lit(nivel).alias("nivel"), "*") for nivel, _, s in levels])
    cut = tiles(_spread(shapes, "nivel", "in1"), list(zooms)).join(shares, ["nivel", "in1"])
    path = out or output_path(spark, "map_tiles")
    write_parquet(cut.repartition("nivel", "zoom", "x").sortWithinPartitions("nivel", "zoom", "x", "y", "in1"), path, ["nivel", "zoom"])
    written = spark.read.schema(cut.schema).parquet(path)
    return written.select("nivel", "zoom", "x", "y", "in1", "cobertura", F.size("shares").cast("bigint").alias("propiedades"))
