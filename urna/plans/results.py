"""Cleaning and keying of the delivered polling-table results.

Every analysis starts here.  Raw rows carry text ids (``2``, ``02``,
``2.0``), padded or unpadded circuit codes, party codes such as ``135.0`` or
``135D``, vote types in several spellings, exact repeated rows and later
corrections of the same fact key.  This module turns them into:

* ``elections``: dense 0-based ``eleccion_id`` in ascending order of
  (anio, eleccion_tipo, recuento_tipo, padron_tipo);
* ``staged``: one cleaned row per raw row, with validity flags;
* ``fact``: one row per fact key, the latest correction winning (ties: the
  larger count), exact repeats counted once;
* ``roster``: one row per election and polling table with its electors.

The fact reduction is a single aggregation on the full fact key whose
partial (map-side) step already collapses repeats, so a key or file holding
a large share of the rows never lands whole on one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.functions.codes import (
    VOTE_TYPES,
    is_known_vote_type,
    pad_code,
    parse_int,
    party_code,
    resolve_vote_type,
    strip,
)
from urna.operators.aggregates import most_frequent
from urna.session import output_path
from urna.sources.sinks import input_version, is_complete, materialize_if_absent
from urna.sources.tables import read_table, table_path

ELECTION_COLS = ["anio", "eleccion_tipo", "recuento_tipo", "padron_tipo"]
PLACE_KEY = ["distrito_id", "seccion_id", "circuito_id"]
TABLE_KEY = ["eleccion_id", "distrito_id", "seccion_id", "circuito_id", "mesa_id"]
FACT_KEY = [
    "eleccion_id",
    "distrito_id",
    "seccion_id",
    "circuito_id",
    "mesa_id",
    "cargo_id",
    "agrupacion_id",
    "lista_numero",
    "votos_tipo",
]
FACT_COLUMNS = [
    "eleccion_id",
    "distrito_id",
    "seccionprovincial_id",
    "seccion_id",
    "circuito_id",
    "mesa_id",
    "cargo_id",
    "agrupacion_id",
    "lista_numero",
    "votos_tipo",
    "votos_cantidad",
]


def normalized_election(df: DataFrame) -> DataFrame:
    """Election columns trimmed and upper-cased."""
    return df.withColumns({c: F.upper(strip(c)) for c in ELECTION_COLS[1:]})


def election_table(raw: DataFrame) -> DataFrame:
    """``eleccion_id`` 0, 1, ... over the distinct election tuples in ascending order."""
    # Few spellings are left once equal ones are dropped, so few are normalised.
    keys = normalized_election(raw.select(*ELECTION_COLS).distinct()).distinct()
    order = Window.orderBy(*ELECTION_COLS)
    return keys.select((F.row_number().over(order) - 1).cast("int").alias("eleccion_id"), *ELECTION_COLS)


def with_election_id(df: DataFrame, elections: DataFrame) -> DataFrame:
    """Attach ``eleccion_id`` by the normalised election tuple.

    ``elections`` has one row per election held, however many results arrive, so it is broadcast.
    """
    return normalized_election(df).join(F.broadcast(elections), ELECTION_COLS, "left")


def stage_results(raw: DataFrame, elections: DataFrame | None, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per raw row.

    ``key_ok`` is false when a province, section, table or office id is not
    integer text or the circuit code is blank; ``type_ok`` is false for an
    unknown vote type.  Raw names and attributes are kept for the dimensions,
    and the extra columns named in ``keep`` pass through unchanged.  Without
    ``elections``, ``eleccion_id`` is null.
    """
    if elections is None:
        rows = normalized_election(raw).withColumn("eleccion_id", F.lit(None).cast("int"))
    else:
        rows = with_election_id(raw, elections)
    # In a step of its own, each text is trimmed once and not wherever an expression below names it.
    trimmed = {c: strip(c) for c in ("circuito_id", "agrupacion_id", "lista_numero")}
    trimmed["votos_tipo"] = F.upper(strip("votos_tipo"))
    staged = rows.withColumns(trimmed).select(
        "eleccion_id",
        *ELECTION_COLS,
        parse_int("distrito_id").alias("distrito_id"),
        F.coalesce(parse_int("seccionprovincial_id"), F.lit(0)).alias("seccionprovincial_id"),
        parse_int("seccion_id").alias("seccion_id"),
        F.when(F.col("circuito_id") != "", pad_code("circuito_id", 6)).alias("circuito_id"),
        parse_int("mesa_id", "bigint").alias("mesa_id"),
        parse_int("cargo_id").alias("cargo_id"),
        party_code("agrupacion_id").alias("agrupacion_id"),
        F.when(F.col("lista_numero") != "", F.col("lista_numero")).alias("lista_numero"),
        resolve_vote_type("votos_tipo").alias("votos_tipo"),
        F.coalesce(F.col("votos_cantidad"), F.lit(0)).cast("bigint").alias("votos_cantidad"),
        F.col("votos_cantidad").isNull().alias("votos_null"),
        "recibido_en",
        "archivo",
        "distrito_nombre",
        "seccionprovincial_nombre",
        "seccion_nombre",
        "circuito_nombre",
        "mesa_electores",
        "mesa_tipo",
        "cargo_nombre",
        "agrupacion_nombre",
        "lista_nombre",
        *keep,
    )
    key_ok = (
        F.col("distrito_id").isNotNull()
        & F.col("seccion_id").isNotNull()
        & F.col("circuito_id").isNotNull()
        & F.col("mesa_id").isNotNull()
        & F.col("cargo_id").isNotNull()
    )
    return staged.withColumns({"key_ok": key_ok, "type_ok": is_known_vote_type("votos_tipo")})


def sort_first(key: Sequence[str], col: str = "mesa_id") -> list[str]:
    """``key`` with ``col`` in front.

    Spark sorts rows to find the latest one per key. Table numbers differ most, so with
    them in front few comparisons go on to the other columns.
    """
    return [col, *(k for k in key if k != col)]


def reduce_to_fact(staged: DataFrame, keep_received: bool = False) -> DataFrame:
    """One row per fact key: the latest ``recibido_en`` wins, ties the larger count, then the larger provincial section.

    Rows whose keys or vote type cannot be read are left out.
    """
    # Left out after the grouping: a filter before it would clean every key a second time.
    version = F.when(F.col("key_ok") & F.col("type_ok"), F.struct("recibido_en", "votos_cantidad", "seccionprovincial_id"))
    fact = staged.groupBy(*sort_first(FACT_KEY)).agg(F.max(version).alias("w")).where(F.col("w").isNotNull()).select(*FACT_KEY, "w.*")
    return fact.select(*FACT_COLUMNS, *(["recibido_en"] if keep_received else []))


def counted_circuits(staged: DataFrame) -> DataFrame:
    """The circuits of each election with a row whose keys and vote type can be read."""
    # As in ``reduce_to_fact``, a filter before the grouping would clean every key a second time.
    readable = F.max(F.col("key_ok") & F.col("type_ok")).alias("readable")
    return staged.groupBy("eleccion_id", *PLACE_KEY).agg(readable).where("readable").drop("readable")


def roster_from_staged(staged: DataFrame) -> DataFrame:
    """One row per election and polling table: largest electors given, most frequent table type."""
    rows = staged.where(
        F.col("distrito_id").isNotNull()
        & F.col("seccion_id").isNotNull()
        & F.col("circuito_id").isNotNull()
        & F.col("mesa_id").isNotNull()
    ).select(*TABLE_KEY, "mesa_electores", F.upper(strip("mesa_tipo")).alias("mesa_tipo"))
    per_type = rows.groupBy(*TABLE_KEY, "mesa_tipo").agg(
        F.count(F.lit(1)).alias("n"), F.max("mesa_electores").alias("e")
    )
    return per_type.groupBy(*TABLE_KEY).agg(
        F.max("e").alias("mesa_electores"),
        F.min_by(
            F.col("mesa_tipo"),
            F.when(F.col("mesa_tipo").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("mesa_tipo"))),
        ).alias("mesa_tipo"),
    )


class Results:
    """The shared stages of one results delivery under ``root``.

    Elections, vote fact, roster and party names are stored when they are first asked for
    and then served from storage, so that analyses don't clean all raw rows again.  The
    stored tables belong to the files that they were built from: a new delivery
    gives new ones.  With ``raw``, rows that no folder holds, nothing is stored.
    With ``only``, the other tables hold the elections with these ids alone.
    """

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame | None = None, only: Sequence[int] | None = None):
        self.spark = spark
        self.root = root
        self._raw = raw
        self._only = None if only is None else sorted(set(only))

    def of(self, elections: Sequence[int]) -> Results:
        """The stages of some elections, by their ids; rows of others are not cleaned for them."""
        return Results(self.spark, self.root, self._raw, elections)

    @cached_property
    def store(self) -> str:
        """The folder of the tables stored for the present files."""
        return output_path(self.spark, "results", input_version(self.spark, table_path(self.root, "poll_results")))

    def served(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """What ``build`` gives, stored under ``name`` for the present files."""
        if self._raw is not None:
            return build()
        return materialize_if_absent(self.spark, f"{self.store}/{name}", build, partition_by)

    def served_by_election(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """``served`` for a table with an ``eleccion_id``: some elections come from the whole table if it is stored."""
        if self._only is None:
            return self.served(name, build)
        if self._raw is None and is_complete(self.spark, f"{self.store}/{name}"):
            return self.served(name, build).where(F.col("eleccion_id").isin(self._only))
        chosen = hashlib.sha256(repr(self._only).encode()).hexdigest()[:16]
        return self.served(f"{name}-of-{chosen}", build)

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else read_table(self.spark, self.root, "poll_results")

    @cached_property
    def elections(self) -> DataFrame:
        return self.served("elections", lambda: election_table(self.raw))

    @cached_property
    def staged(self) -> DataFrame:
        if self._only is None:
            return stage_results(self.raw, self.elections)
        chosen = F.col("eleccion_id").isin(self._only)
        # Files and row groups of other years are skipped.
        years = [r[0] for r in self.elections.where(chosen).select("anio").distinct().collect()]
        return stage_results(self.raw.where(F.col("anio").isin(years)), self.elections).where(chosen)

    @cached_property
    def fact(self) -> DataFrame:
        """The vote fact, in one folder for each election; as it comes when it holds chosen ones."""
        if self._only is not None:
            return self.served_by_election("fact", lambda: reduce_to_fact(self.staged)).select(*FACT_COLUMNS)
        by_election = lambda: reduce_to_fact(self.staged).hint("rebalance", F.col("eleccion_id"))
        return self.served("fact", by_election, ["eleccion_id"]).select(*FACT_COLUMNS)

    def of_election(self, election: Sequence) -> Results:
        """The stages of one election (year, type, count, roll); empty when it is not delivered."""
        found = self.election_id(*election)
        return self.of([] if found is None else [found])

    def votes_of(self, election: Sequence) -> DataFrame:
        """Fact rows of one election (year, type, count, roll); no other election is cleaned or read."""
        return self.of_election(election).fact

    @cached_property
    def circuits(self) -> DataFrame:
        """The circuits of the vote fact by election; the fact is not built for them."""
        return self.served_by_election("circuits", lambda: counted_circuits(self.staged))

    @cached_property
    def roster(self) -> DataFrame:
        return self.served_by_election("roster", lambda: roster_from_staged(self.staged))

    @cached_property
    def parties(self) -> DataFrame:
        """Every party id seen in an election and province, with its name if it has one."""
        return self.served_by_election("parties", lambda: seen_parties(self.staged))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def election_id(self, anio: int, eleccion_tipo: str, recuento_tipo: str, padron_tipo: str) -> int | None:
        """The id of one election, or None when it is not delivered."""
        r = (
            self.elections.where(
                (F.col("anio") == anio)
                & (F.col("eleccion_tipo") == eleccion_tipo.upper())
                & (F.col("recuento_tipo") == recuento_tipo.upper())
                & (F.col("padron_tipo") == padron_tipo.upper())
            )
            .select("eleccion_id")
            .collect()
        )
        return r[0][0] if r else None


def vote_fact(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned vote fact, one row per fact key."""
    return Results(spark, root).fact


def positive_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("votos_tipo") == F.lit(VOTE_TYPES[0]))


def party_names(staged: DataFrame) -> DataFrame:
    """Most frequent trimmed party spelling per election, province and party id (ties smallest)."""
    rows = staged.where(F.col("distrito_id").isNotNull() & F.col("eleccion_id").isNotNull()).select(
        "eleccion_id", "distrito_id", "agrupacion_id", strip("agrupacion_nombre").alias("agrupacion_nombre")
    )
    return most_frequent(rows, ["eleccion_id", "distrito_id", "agrupacion_id"], "agrupacion_nombre")


def seen_parties(staged: DataFrame) -> DataFrame:
    """Every party id of each election and province; ``party_names`` names it, null where no row has a name.

    Rows without a name take part in the counts, so that one pass over the rows finds both.
    """
    key = ["eleccion_id", "distrito_id", "agrupacion_id"]
    name = F.when(F.col("eleccion_id").isNotNull(), strip("agrupacion_nombre")).alias("agrupacion_nombre")
    counts = staged.where(F.col("distrito_id").isNotNull()).groupBy(*key, name).agg(F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("agrupacion_nombre").isNotNull(), F.struct((-F.col("n")).alias("n"), "agrupacion_nombre"))
    return counts.groupBy(*key).agg(F.min_by("agrupacion_nombre", order).alias("agrupacion_nombre"))


# DuckDB restatement of the cleaning above over a ``poll_results`` view: elections,
# staged rows, valid rows and the reduced fact, as common table expressions.
CLEAN_RESULTS_CTE = r"""
el AS (
  SELECT anio, et, rt, pt,
         CAST(row_number() OVER (ORDER BY anio, et, rt, pt) - 1 AS INTEGER) AS eleccion_id
  FROM (SELECT DISTINCT anio, upper(trim(eleccion_tipo)) et, upper(trim(recuento_tipo)) rt,
               upper(trim(padron_tipo)) pt FROM poll_results)
),
staged AS (
  SELECT el.eleccion_id,
    CASE WHEN regexp_full_match(trim(distrito_id), '[0-9]+(\.0)?')
         THEN CAST(regexp_extract(trim(distrito_id), '^([0-9]+)', 1) AS INTEGER) END AS distrito_id,
    COALESCE(CASE WHEN regexp_full_match(trim(seccionprovincial_id), '[0-9]+(\.0)?')
         THEN CAST(regexp_extract(trim(seccionprovincial_id), '^([0-9]+)', 1) AS INTEGER) END, 0)
         AS seccionprovincial_id,
    CASE WHEN regexp_full_match(trim(seccion_id), '[0-9]+(\.0)?')
         THEN CAST(regexp_extract(trim(seccion_id), '^([0-9]+)', 1) AS INTEGER) END AS seccion_id,
    CASE WHEN trim(circuito_id) = '' THEN NULL
         WHEN length(trim(circuito_id)) >= 6 THEN trim(circuito_id)
         ELSE lpad(trim(circuito_id), 6, '0') END AS circuito_id,
    CASE WHEN regexp_full_match(trim(mesa_id), '[0-9]+(\.0)?')
         THEN CAST(regexp_extract(trim(mesa_id), '^([0-9]+)', 1) AS BIGINT) END AS mesa_id,
    CASE WHEN regexp_full_match(trim(cargo_id), '[0-9]+(\.0)?')
         THEN CAST(regexp_extract(trim(cargo_id), '^([0-9]+)', 1) AS INTEGER) END AS cargo_id,
    CASE WHEN agrupacion_id IS NULL THEN '000000'
         WHEN regexp_full_match(trim(agrupacion_id), '[0-9]+(\.[0-9]*)?') THEN
           CASE WHEN length(CAST(CAST(regexp_extract(trim(agrupacion_id), '^([0-9]+)', 1) AS HUGEINT) AS VARCHAR)) >= 6
                THEN CAST(CAST(regexp_extract(trim(agrupacion_id), '^([0-9]+)', 1) AS HUGEINT) AS VARCHAR)
                ELSE lpad(CAST(CAST(regexp_extract(trim(agrupacion_id), '^([0-9]+)', 1) AS HUGEINT) AS VARCHAR), 6, '0') END
         ELSE trim(agrupacion_id) END AS agrupacion_id,
    CASE WHEN trim(lista_numero) = '' THEN NULL ELSE trim(lista_numero) END AS lista_numero,
    CASE WHEN upper(trim(votos_tipo)) = 'EN BLANCO' THEN 'BLANCO' ELSE upper(trim(votos_tipo)) END AS votos_tipo,
    COALESCE(votos_cantidad, 0) AS votos_cantidad,
    recibido_en, mesa_electores, mesa_tipo, agrupacion_nombre
  FROM poll_results r JOIN el ON r.anio = el.anio AND upper(trim(r.eleccion_tipo)) = el.et
    AND upper(trim(r.recuento_tipo)) = el.rt AND upper(trim(r.padron_tipo)) = el.pt
),
valid AS (
  SELECT * FROM staged
  WHERE distrito_id IS NOT NULL AND seccion_id IS NOT NULL AND circuito_id IS NOT NULL
    AND mesa_id IS NOT NULL AND cargo_id IS NOT NULL
    AND votos_tipo IN ('POSITIVO', 'BLANCO', 'NULO', 'IMPUGNADO', 'RECURRIDO')
),
fact AS (
  SELECT eleccion_id, distrito_id, seccionprovincial_id, seccion_id, circuito_id, mesa_id, cargo_id,
         agrupacion_id, lista_numero, votos_tipo, votos_cantidad
  FROM (SELECT *, row_number() OVER (
          PARTITION BY eleccion_id, distrito_id, seccion_id, circuito_id, mesa_id, cargo_id,
                       agrupacion_id, lista_numero, votos_tipo
          ORDER BY recibido_en DESC, votos_cantidad DESC, seccionprovincial_id DESC) AS rn
        FROM valid)
  WHERE rn = 1
)
"""
