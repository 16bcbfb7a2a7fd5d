"""Dimension tables of the relational schema, built from the raw results.

Each table gets one canonical name per key: names are title-cased after any
non-letter and stripped, and the most frequent normalised name wins, ties to
the smallest.  Frequencies count distinct (election, key, raw name) rows, so
a name used on many polling tables does not outvote a spelling fix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.codes import strip
from urna.functions.names import normalize_name
from urna.operators.aggregates import most_frequent
from urna.operators.joins import join_null_safe
from urna.plans.results import CLEAN_RESULTS_CTE, FACT_COLUMNS, FACT_KEY, TABLE_KEY, Results, party_names
from urna.sources.sinks import write_parquet

# Map-tag prefix per election type.
ELECTION_TYPE_TAGS = {"PASO": "PASO", "GENERAL": "GRAL", "BALLOTAGE": "BLTG"}
# Map-tag suffix per roll type.
ROLL_TAGS = {"NORMAL": "n", "COMANDO": "c"}


def _map(d: dict) -> F.Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def election_tag(tipo: str = "eleccion_tipo", anio: str = "anio", padron: str = "padron_tipo") -> F.Column:
    """``PASO``/``GRAL``/``BLTG`` + two-digit year + ``n``/``c``, such as ``GRAL15n``."""
    return F.concat(
        F.try_element_at(_map(ELECTION_TYPE_TAGS), F.col(tipo)),
        F.lpad((F.col(anio) % 100).cast("string"), 2, "0"),
        F.try_element_at(_map(ROLL_TAGS), F.col(padron)),
    )


def canonical_name(
    rows: DataFrame, keys: Sequence[str], name: str, distinct_on: Sequence[str], out: str | None = None
) -> DataFrame:
    """Most frequent normalised non-blank name per key over distinct ``distinct_on + [name]`` rows."""
    out = out or name
    d = rows.select(*distinct_on, name).distinct()
    n = d.select(*keys, normalize_name(name).alias(out)).where(F.col(out).isNotNull() & (F.col(out) != ""))
    return most_frequent(n, keys, out)


def _with_all_keys(rows: DataFrame, keys: Sequence[str], named: DataFrame) -> DataFrame:
    return rows.select(*keys).distinct().join(named, list(keys), "left")


def elections_dim(res: Results) -> DataFrame:
    return res.elections.withColumn("eleccion_tag", election_tag())


def provinces_dim(res: Results) -> DataFrame:
    rows = res.staged.where(F.col("distrito_id").isNotNull())
    names = canonical_name(rows, ["distrito_id"], "distrito_nombre", ["eleccion_id", "distrito_id"])
    return _with_all_keys(rows, ["distrito_id"], names)


def sections_dim(res: Results) -> DataFrame:
    keys = ["distrito_id", "seccion_id"]
    rows = res.staged.where(F.col("distrito_id").isNotNull() & F.col("seccion_id").isNotNull())
    names = canonical_name(rows, keys, "seccion_nombre", ["eleccion_id", *keys])
    sp_rows = rows.select("eleccion_id", *keys, "seccionprovincial_id").distinct()
    sp = most_frequent(sp_rows, keys, "seccionprovincial_id")
    return (
        _with_all_keys(rows, keys, names)
        .join(sp, keys, "left")
        .select(*keys, F.coalesce("seccionprovincial_id", F.lit(0)).alias("seccionprovincial_id"), "seccion_nombre")
    )


def provincial_sections_dim(res: Results) -> DataFrame:
    keys = ["distrito_id", "seccionprovincial_id"]
    rows = res.staged.where(F.col("distrito_id").isNotNull())
    names = canonical_name(rows, keys, "seccionprovincial_nombre", ["eleccion_id", *keys])
    return _with_all_keys(rows, keys, names)


def circuits_dim(res: Results) -> DataFrame:
    keys = ["eleccion_id", "distrito_id", "seccion_id", "circuito_id"]
    rows = res.staged.where(
        F.col("distrito_id").isNotNull() & F.col("seccion_id").isNotNull() & F.col("circuito_id").isNotNull()
    )
    names = canonical_name(rows, keys, "circuito_nombre", [*keys, "mesa_id"])
    return _with_all_keys(rows, keys, names)


def offices_dim(res: Results) -> DataFrame:
    rows = res.staged.where(F.col("cargo_id").isNotNull())
    names = canonical_name(rows, ["cargo_id"], "cargo_nombre", ["eleccion_id", "cargo_id"])
    tags = res.table("cargo_tags").select("cargo_id", "cargo_tag")
    return _with_all_keys(rows, ["cargo_id"], names).join(tags, "cargo_id", "left").select(
        "cargo_id", "cargo_nombre", "cargo_tag"
    )


def party_lists_dim(res: Results) -> DataFrame:
    keys = ["eleccion_id", "distrito_id", "agrupacion_id", "votos_tipo", "lista_numero"]
    rows = res.staged.where(F.col("distrito_id").isNotNull())
    lists = rows.select(*keys, strip("lista_nombre").alias("lista_nombre"))
    list_names = most_frequent(lists, keys, "lista_nombre")
    seen = rows.select(*keys).distinct()
    named = seen.join(party_names(res.staged), ["eleccion_id", "distrito_id", "agrupacion_id"], "left")
    return join_null_safe(named, list_names, keys, "left").select(*keys, "agrupacion_nombre", "lista_nombre")


def _store(res: Results, build: Callable[[Results], DataFrame], out: str | None, name: str) -> DataFrame:
    """The table written to ``out``, or else stored once for the present files."""
    if out is None:
        return res.served(f"dimensions/{name}", lambda: build(res))
    write_parquet(build(res), out)
    return res.spark.read.parquet(out)


def election_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Election table: dense ids and map tags; written and served from storage."""
    return _store(Results(spark, root), elections_dim, out, "election")


def province_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Province table with one canonical name per province id."""
    return _store(Results(spark, root), provinces_dim, out, "province")


def section_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Section table with its provincial section and canonical name."""
    return _store(Results(spark, root), sections_dim, out, "section")


def provincial_section_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Provincial-section table, including provincial section 0."""
    return _store(Results(spark, root), provincial_sections_dim, out, "provincial_section")


def circuit_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Circuit table per election with its section and canonical name."""
    return _store(Results(spark, root), circuits_dim, out, "circuit")


def table_roster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Polling-table roster: electors and table type per election and table."""
    return _store(Results(spark, root), lambda res: res.roster, out, "roster")


def office_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Office table with canonical name and ballot tag."""
    return _store(Results(spark, root), offices_dim, out, "office")


def party_list_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Party and list table per election and province."""
    return _store(Results(spark, root), party_lists_dim, out, "party_list")


# Written tables of the schema job and their keys.
SCHEMA_KEYS = {
    "election_dimension": ["eleccion_id"],
    "province_dimension": ["distrito_id"],
    "provincial_section_dimension": ["distrito_id", "seccionprovincial_id"],
    "section_dimension": ["distrito_id", "seccion_id"],
    "circuit_dimension": ["eleccion_id", "distrito_id", "seccion_id", "circuito_id"],
    "table_roster": TABLE_KEY,
    "office_dimension": ["cargo_id"],
    "party_list_dimension": ["eleccion_id", "distrito_id", "agrupacion_id", "votos_tipo", "lista_numero"],
    "results_ingest": FACT_KEY,
}


def decompose_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole schema job: write the eight dimensions and the vote fact, then check them.

    Returns one row per written table with its row count and whether its key
    columns identify rows.  Raises if a fact key refers to a missing
    election, province, section, circuit, table or office.
    """
    res = Results(spark, root)
    base = out or f"{res.store}/schema"
    res.staged.persist()
    builders = {
        "election_dimension": lambda: elections_dim(res),
        "province_dimension": lambda: provinces_dim(res),
        "provincial_section_dimension": lambda: provincial_sections_dim(res),
        "section_dimension": lambda: sections_dim(res),
        "circuit_dimension": lambda: circuits_dim(res),
        "table_roster": lambda: res.roster,
        "office_dimension": lambda: offices_dim(res),
        "party_list_dimension": lambda: party_lists_dim(res),
    }
    stored = {}
    for name, build in builders.items():
        write_parquet(build(), f"{base}/{name}")
        stored[name] = spark.read.parquet(f"{base}/{name}")
    write_parquet(res.fact, f"{base}/results_ingest", ["eleccion_id"])
    stored["results_ingest"] = spark.read.parquet(f"{base}/results_ingest").select(*FACT_COLUMNS)
    res.staged.unpersist()

    fact = stored["results_ingest"]
    refs = [
        ("election_dimension", ["eleccion_id"]),
        ("province_dimension", ["distrito_id"]),
        ("section_dimension", ["distrito_id", "seccion_id"]),
        ("circuit_dimension", ["eleccion_id", "distrito_id", "seccion_id", "circuito_id"]),
        ("table_roster", TABLE_KEY),
        ("office_dimension", ["cargo_id"]),
    ]
    for name, keys in refs:
        missing = fact.select(*keys).distinct().join(stored[name].select(*keys), keys, "left_anti")
        if missing.limit(1).count():
            raise ValueError(f"vote fact refers to keys missing from {name}")

    rows = []
    for name, df in stored.items():
        keys = SCHEMA_KEYS[name]
        agg = df.agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_distinct(F.struct(*keys)).alias("k"),
        ).first()
        rows.append((name, int(agg["filas"]), int(agg["filas"]) == int(agg["k"])))
    return spark.createDataFrame(rows, "tabla string, filas bigint, keys_unique boolean")


# Election table with dense ids and map tags.
ELECTION_DIMENSION_SQL = "WITH " + CLEAN_RESULTS_CTE + r"""
SELECT eleccion_id, anio, et AS eleccion_tipo, rt AS recuento_tipo, pt AS padron_tipo,
  (CASE et WHEN 'PASO' THEN 'PASO' WHEN 'GENERAL' THEN 'GRAL' WHEN 'BALLOTAGE' THEN 'BLTG' END)
  || lpad(CAST(anio % 100 AS VARCHAR), 2, '0')
  || (CASE pt WHEN 'NORMAL' THEN 'n' WHEN 'COMANDO' THEN 'c' END) AS eleccion_tag
FROM el
"""

# Roster: largest electors per election and table, most frequent table type (ties: smallest).
TABLE_ROSTER_SQL = "WITH " + CLEAN_RESULTS_CTE + r""",
t AS (SELECT eleccion_id, distrito_id, seccion_id, circuito_id, mesa_id, upper(trim(mesa_tipo)) AS mt,
             count(*) AS n, max(mesa_electores) AS e
      FROM staged WHERE distrito_id IS NOT NULL AND seccion_id IS NOT NULL AND circuito_id IS NOT NULL
        AND mesa_id IS NOT NULL
      GROUP BY ALL),
r AS (SELECT eleccion_id, distrito_id, seccion_id, circuito_id, mesa_id, max(e) AS mesa_electores
      FROM t GROUP BY ALL),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eleccion_id, distrito_id, seccion_id,
        circuito_id, mesa_id ORDER BY n DESC, mt) AS rn FROM t WHERE mt IS NOT NULL) WHERE rn = 1)
SELECT r.*, m.mt AS mesa_tipo FROM r LEFT JOIN m USING (eleccion_id, distrito_id, seccion_id, circuito_id, mesa_id)
"""
