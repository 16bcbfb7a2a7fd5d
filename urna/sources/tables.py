"""Declared schemas of the delivered tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "coordinates",
            T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ),
    ]
)


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _s(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` text."""
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "poll_results": _s(
        "anio int, eleccion_tipo string, recuento_tipo string, padron_tipo string, "
        "distrito_id string, distrito_nombre string, seccionprovincial_id string, "
        "seccionprovincial_nombre string, seccion_id string, seccion_nombre string, "
        "circuito_id string, circuito_nombre string, mesa_id string, mesa_electores bigint, "
        "mesa_tipo string, cargo_id string, cargo_nombre string, agrupacion_id string, "
        "agrupacion_nombre string, lista_numero string, lista_nombre string, votos_tipo string, "
        "votos_cantidad bigint, archivo string, recibido_en timestamp"
    ),
    "hogares": _s(
        "HOGAR_REF_ID bigint, onda string, distrito_id int, seccion_id int, "
        "seccion_nombre string, circuito string"
    ),
    "personas": _s("HOGAR_REF_ID bigint, onda string, componente int, P47T_persona double"),
    "cargo_tags": _s("cargo_id int, cargo_nombre string, cargo_tag string"),
    "bloc_labels": _s("agrupacion_nombre string, votos_cantidad bigint, fuerza string"),
    "seccion_dpto": _s("distrito_id int, seccion_id int, in1_prov string, in1_dpto string"),
    "radios": _s(
        "radio string, DPTO int, IDDPTO int, NOMDPTO string, PROV int, IDPROV int, "
        "PROV_REF_ID int, NOMPROV string, Region string"
    ),
    "censo_radios": _s("radio bigint, varon bigint, mujer bigint, total bigint"),
    "radio_seccion": _s("COD_2010 string, distrito_id int, seccion_id int, seccion_nombre string"),
    "circuit_shapes": T.StructType(
        [
            T.StructField("circuito", T.StringType()),
            T.StructField("in1_prov", T.StringType()),
            T.StructField("in1_dpto", T.StringType()),
            T.StructField("geometry", GEOMETRY),
        ]
    ),
    "area_shapes": T.StructType(
        [
            T.StructField("in1", T.StringType()),
            T.StructField("nam", T.StringType()),
            T.StructField("nivel", T.StringType()),
            T.StructField("geometry", GEOMETRY),
        ]
    ),
    "map_styles": _s("style_key string, style_id string"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
