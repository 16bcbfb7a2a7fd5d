"""GeoJSON features as table rows, and rows as GeoJSON.

Reading keeps coordinates as JSON text first and parses them by geometry
type, so Polygons and MultiPolygons can share a file; a Polygon becomes a
one-part MultiPolygon.  A collection is one JSON document, often on one line.
It is read in pieces that end at a closing brace, so tasks share a large file;
nesting is then counted across the pieces to put each feature together.  Writing emits one feature per line, so a layer is
written by many tasks instead of one FeatureCollection built in one place;
``null`` properties are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urna.sources.tables import GEOMETRY

_RAW_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
        ),
    ]
)
_POLY = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_MULTI = T.ArrayType(_POLY)


def _geometry(raw: F.Column) -> F.Column:
    t = raw.getField("type")
    c = raw.getField("coordinates")
    multi = F.when(t == "Polygon", F.array(F.from_json(c, _POLY))).when(t == "MultiPolygon", F.from_json(c, _MULTI))
    return F.when(raw.isNull(), F.lit(None).cast(GEOMETRY)).otherwise(
        F.struct(F.lit("MultiPolygon").alias("type"), multi.alias("coordinates"))
    )


#: Text up to the first opening brace outside quotes.
_TO_BRACE = r'^(?:[^"{]++|"(?:[^"\\]++|\\.)*+")*+\{'


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _nesting(text: Column) -> Column:
    """How many levels a piece opens, less the one that its last brace closes; ``text`` begins outside quotes."""
    closes = F.when(_count(text, '"') % 2 == 0, 1).otherwise(0)
    return _count(F.regexp_replace(text, r'"[^"]*("|$)', ""), "{") - closes


def collection_objects(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``value``: the JSON text of each object one level inside the documents at ``paths``.

    A file's blocks are read by different tasks.  Whether a block begins inside quotes, and at
    which level, follows from sums over the blocks before it: one row a block.
    """
    block = ["file", "block"]
    pieces = (
        spark.read.option("lineSep", "}")
        .text(list(paths))
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
        .withColumn("at", F.monotonically_increasing_id())
    )
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    rest = F.regexp_replace(plain, r'^[^"]*("|$)', "")  # what follows quotes that were open before
    quoted = _nesting(rest) + F.when(F.contains(plain, F.lit('"')), 0).otherwise(1)
    in_block = Window.partitionBy(*block).orderBy("at")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    counted = pieces.withColumns({"quotes": _count(plain, '"'), "_plain": _nesting(plain), "_quoted": quoted}).withColumn(
        "_open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2
    )
    # The nesting of a piece if its block begins outside quotes, and if it begins inside them.
    counted = counted.withColumns(
        {
            "outside": F.when(F.col("_open") == 0, F.col("_plain")).otherwise(F.col("_quoted")),
            "inside": F.when(F.col("_open") == 0, F.col("_quoted")).otherwise(F.col("_plain")),
        }
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    sums = counted.groupBy(*block).agg(*[F.sum(c).alias(c) for c in ("quotes", "outside", "inside")])
    begins = sums.withColumn("begins_quoted", so_far("quotes") % 2 == 1)
    begins = begins.withColumn("_change", F.when(F.col("begins_quoted"), F.col("inside")).otherwise(F.col("outside")))
    begins = begins.select(*block, "begins_quoted", so_far("_change").alias("_level"))

    placed = counted.join(F.broadcast(begins), block)
    placed = placed.withColumn("_change", F.when(F.col("begins_quoted"), F.col("inside")).otherwise(F.col("outside")))
    level = F.col("_level") + F.sum("_change").over(in_block)
    closes = (F.col("_open") + F.col("quotes") + F.col("begins_quoted").cast("int")) % 2 == 0
    ended = placed.withColumn("_ends", (closes & (level == 1)).cast("int"))
    # Pieces up to an object's last one share the number of objects that ended before them.
    ends = ended.groupBy(*block).agg(F.sum("_ends").alias("_n")).select(*block, so_far("_n").alias("_ended"))
    number = F.col("_ended") + F.coalesce(F.sum("_ends").over(earlier), F.lit(0))
    parts = ended.join(F.broadcast(ends), block).select("file", number.alias("number"), "_ends", F.struct("block", "at", "value").alias("piece"))
    whole = parts.groupBy("file", "number").agg(F.sort_array(F.collect_list("piece")).alias("pieces"), F.max("_ends").alias("_ends")).where("_ends = 1")
    text = F.array_join(F.transform("pieces", lambda p: p["value"]), "}")
    inner = F.when(F.col("number") == 0, F.regexp_replace(text, _TO_BRACE, "")).otherwise(text)
    return whole.select(F.concat(F.lit("{"), F.regexp_replace(inner, _TO_BRACE, ""), F.lit("}")).alias("value"))


def read_geojson(
    spark: SparkSession, paths: str | Sequence[str], properties: Sequence[str] = (), line_delimited: bool = False
) -> DataFrame:
    """One row per feature: the requested properties (as text) and a MultiPolygon geometry.

    ``line_delimited`` reads one feature per line; otherwise each file is a
    FeatureCollection.  Both are split over tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if line_delimited:
        feats = spark.read.schema(_RAW_FEATURE).json(paths)
    else:
        found = collection_objects(spark, paths).select(F.from_json("value", _RAW_FEATURE).alias("feature"))
        feats = found.select("feature.*").where("type = 'Feature'")
    return feats.select(
        *[F.col("properties").getItem(p).alias(p) for p in properties], _geometry(F.col("geometry")).alias("geometry")
    )


def feature_json(df: DataFrame, properties: Sequence[str], geometry: str = "geometry") -> DataFrame:
    """One JSON text column ``value`` per row: a GeoJSON Feature with null properties kept."""
    feat = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"),
        F.col(geometry).alias("geometry"),
    )
    return df.select(F.to_json(feat, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson(df: DataFrame, path: str, properties: Sequence[str], geometry: str = "geometry") -> str:
    """Overwrite ``path`` with line-delimited GeoJSON features."""
    feature_json(df, properties, geometry).write.mode("overwrite").text(path)
    return path
