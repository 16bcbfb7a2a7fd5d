"""Electorate, vote-type and turnout analyses over the roster and the vote fact.

The roster has one row per election and polling table; circuit sums of it
are joined to circuit sums of the fact, so neither side is joined at polling
table grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.functions.codes import VOTE_TYPES
from urna.operators.aggregates import describe_by_group, histogram
from urna.operators.frames import patch_partition, pivot_sum, ratio_to_median
from urna.operators.rollups import rollup_levels
from urna.plans.blocs import main_contest_rows
from urna.plans.results import CLEAN_RESULTS_CTE, TABLE_KEY, Results
from urna.session import output_path
from urna.sources.csv import read_two_header_csv, write_two_header_csv
from urna.sources.sinks import input_version, materialize_if_absent
from urna.sources.tables import table_path

CIRCUIT = ["eleccion_id", "distrito_id", "seccion_id", "circuito_id"]
CONTEST_CIRCUIT = ["eleccion_id", "cargo_id", "distrito_id", "seccion_id", "circuito_id"]
DEFAULT_PATCH_TARGET = (2017, "GENERAL", "PROVISORIO", "NORMAL")
DEFAULT_PATCH_SOURCE = (2017, "GENERAL", "DEFINITIVO", "NORMAL")


def circuit_electorate(roster: DataFrame) -> DataFrame:
    """Per election and circuit: non-null electors summed (null if none) and table count."""
    return roster.groupBy(*CIRCUIT).agg(
        F.sum("mesa_electores").alias("electores"), F.count(F.lit(1)).alias("mesas")
    )


def electorate_levels(res: Results) -> DataFrame:
    levels = [
        ("circuit", CIRCUIT),
        ("section", ["eleccion_id", "distrito_id", "seccion_id"]),
        ("national", ["eleccion_id"]),
    ]
    return rollup_levels(circuit_electorate(res.roster), levels, CIRCUIT, ["electores", "mesas"])


def electorate_totals(spark: SparkSession, root: str) -> DataFrame:
    """Electors and table counts per election at circuit, section and national level."""
    return electorate_levels(Results(spark, root))


def vote_type_levels(res: Results) -> DataFrame:
    keys = ["eleccion_id", "cargo_id", "distrito_id", "seccion_id", "circuito_id", "votos_tipo"]
    finest = res.fact.groupBy(*keys).agg(F.sum("votos_cantidad").alias("votos"))
    levels = [
        ("circuit", keys),
        ("section", ["eleccion_id", "cargo_id", "distrito_id", "seccion_id", "votos_tipo"]),
        ("national", ["eleccion_id", "cargo_id", "votos_tipo"]),
    ]
    return rollup_levels(finest, levels, keys[:-1] + ["votos_tipo"], ["votos"])


def votes_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Votes per contest and vote type at circuit, section and national level."""
    return vote_type_levels(Results(spark, root))


def type_pivot(res: Results) -> DataFrame:
    wide = pivot_sum(res.fact, CONTEST_CIRCUIT, "votos_tipo", "votos_cantidad", VOTE_TYPES)
    return wide.select(*CONTEST_CIRCUIT, *[F.col(t).cast("bigint").alias(t) for t in VOTE_TYPES])


def vote_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per contest and circuit with one vote column per vote type (null when absent)."""
    return type_pivot(Results(spark, root))


def turnout_rows(res: Results) -> DataFrame:
    pos = res.fact.groupBy(*CONTEST_CIRCUIT).agg(
        F.sum(F.when(F.col("votos_tipo") == "POSITIVO", F.col("votos_cantidad")).otherwise(F.lit(0))).alias(
            "positivos"
        )
    )
    elec = circuit_electorate(res.roster).select(*CIRCUIT, "electores")
    return pos.join(elec, CIRCUIT, "left").select(
        *CONTEST_CIRCUIT,
        "positivos",
        "electores",
        F.try_divide(F.col("positivos").cast("double"), F.col("electores").cast("double")).alias("turnout"),
    )


def turnout(spark: SparkSession, root: str) -> DataFrame:
    """Positive votes over electors per contest and circuit; values above 1 are kept."""
    return turnout_rows(Results(spark, root))


def electorate_vs_median(spark: SparkSession, root: str) -> DataFrame:
    """Each circuit's electors over its median across elections, to 2 decimals."""
    elec = circuit_electorate(Results(spark, root).roster).select(*CIRCUIT, "electores")
    compared = ratio_to_median(elec, ["distrito_id", "seccion_id", "circuito_id"], "electores")
    return compared.select(*CIRCUIT, "electores", F.col("median").alias("mediana"), "ratio")


def patched_roster(res: Results, target: Sequence = DEFAULT_PATCH_TARGET, source: Sequence = DEFAULT_PATCH_SOURCE):
    t = res.election_id(*target)
    s = res.election_id(*source)
    roster = res.roster.select(*TABLE_KEY, "mesa_electores")
    if t is None:
        return roster, t
    return patch_partition(roster, "eleccion_id", s, t), t


def roster_patch(
    spark: SparkSession, root: str, target: Sequence = DEFAULT_PATCH_TARGET, source: Sequence = DEFAULT_PATCH_SOURCE
) -> DataFrame:
    """Roster of every election, the target's tables replaced by a relabelled copy of the source's."""
    return patched_roster(Results(spark, root), target, source)[0]


def votes_aligned_to_roster(
    spark: SparkSession, root: str, target: Sequence = DEFAULT_PATCH_TARGET, source: Sequence = DEFAULT_PATCH_SOURCE
) -> DataFrame:
    """Target-election votes per patched-roster table and office; voteless tables kept as nulls."""
    res = Results(spark, root)
    roster, t = patched_roster(res, target, source)
    tid = -1 if t is None else t
    tables = roster.where(F.col("eleccion_id") == tid).select(*TABLE_KEY)
    votes = (
        res.fact.where(F.col("eleccion_id") == tid)
        .groupBy(*TABLE_KEY, "cargo_id")
        .agg(F.sum("votos_cantidad").alias("votos"))
    )
    # Every table with every office is what this returns.
    grid = tables.crossJoin(votes.select("cargo_id").distinct())
    return grid.join(votes, [*TABLE_KEY, "cargo_id"], "left").select(*TABLE_KEY, "cargo_id", "votos")


def electorate_rollups_materialized(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Electorate and vote-type rollups, computed and stored only when absent for the present files, served from storage."""
    res = Results(spark, root)
    base = f"{store or output_path(spark, 'rollups')}/{input_version(spark, table_path(root, 'poll_results'))}"
    materialize_if_absent(spark, f"{base}/votes_by_type", lambda: vote_type_levels(res))
    return materialize_if_absent(spark, f"{base}/electorate_totals", lambda: electorate_levels(res)).select(
        "level", "eleccion_id", "distrito_id", "seccion_id", "circuito_id", "electores", "mesas"
    )


#: The two header lines of exported rollups, column by column.
ROLLUP_HEADERS = {
    "section": [("eleccion_id", ""), ("distrito_id", ""), ("seccion_id", ""), ("mesa_electores", "sum"), ("mesa_electores", "size")],
    "circuit": [("eleccion_id", ""), ("distrito_id", ""), ("seccion_id", ""), ("circuito_id", ""), ("mesa_electores", "sum"), ("mesa_electores", "size")],
}
ROLLUP_COLUMNS = "eleccion_id int, distrito_id int, seccion_id int, circuito_id string, mesa_electores_sum bigint, mesa_electores_size bigint"


def electorate_rollup_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the stored section and circuit electorates as CSV with the two header lines of rollup files, and read them back."""
    base = out or f"{Results(spark, root).store}/rollup_export"
    rollups, levels = electorate_rollups_materialized(spark, root), []
    for level, header in ROLLUP_HEADERS.items():
        keys = [upper for upper, lower in header if not lower]
        write_two_header_csv(rollups.where(F.col("level") == level).select(*keys, "electores", "mesas"), f"{base}/{level}", header)
        levels.append(read_two_header_csv(spark, f"{base}/{level}", ROLLUP_COLUMNS).select(F.lit(level).alias("level"), "*"))
    return levels[0].union(levels[1])


def zero_vote_circuits(spark: SparkSession, root: str, min_electors: int = 1000) -> DataFrame:
    """Contests with zero positive votes in circuits whose electors over those contests exceed a bound."""
    t = turnout_rows(Results(spark, root)).where(F.col("positivos") == 0)
    w = Window.partitionBy("distrito_id", "seccion_id", "circuito_id")
    return (
        t.withColumn("electores_circuito", F.sum("electores").over(w))
        .where(F.col("electores_circuito") > F.lit(min_electors))
        .select(*CONTEST_CIRCUIT, "electores", "electores_circuito")
    )


def implausible_ratios(spark: SparkSession, root: str, limit: float = 1.1) -> DataFrame:
    """Turnout rows above ``limit``, or with positive votes and no electors."""
    t = turnout_rows(Results(spark, root))
    reason = (
        F.when(F.col("turnout") > F.lit(limit), F.lit("ratio"))
        .when((F.col("positivos") > 0) & F.coalesce(F.col("electores") == 0, F.lit(True)), F.lit("no_electors"))
    )
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull())


def concentration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per election, circuits from largest electorate down with rank and cumulative elector share."""
    elec = circuit_electorate(Results(spark, root).roster).select(
        *CIRCUIT, F.coalesce("electores", F.lit(0)).alias("electores")
    )
    w = Window.partitionBy("eleccion_id").orderBy(F.desc("electores"), "distrito_id", "seccion_id", "circuito_id")
    running = F.sum("electores").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("electores").over(Window.partitionBy("eleccion_id"))
    return elec.select(
        *CIRCUIT,
        "electores",
        (F.row_number().over(w) - 1).cast("bigint").alias("rank"),
        F.try_divide(running.cast("double"), total.cast("double")).alias("cum_share"),
    )


def describe_electors(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of electors per polling table for each election."""
    return describe_by_group(Results(spark, root).roster, ["eleccion_id"], "mesa_electores")


# Default turnout bin edges: 0, 0.1, ..., 1.2.
TURNOUT_EDGES = [i / 10 for i in range(13)]


def turnout_histogram(spark: SparkSession, root: str, edges: Sequence[float] = TURNOUT_EDGES) -> DataFrame:
    """Circuit turnout counts per office and bin, empty bins included."""
    t = turnout_rows(Results(spark, root)).where(F.col("turnout").isNotNull())
    return histogram(t, "turnout", edges, ["cargo_id"])


def votes_with_electorate(spark: SparkSession, root: str, min_positive: int = 15_900_000) -> DataFrame:
    """Vote-type columns of main contests per circuit, beside the circuit electorate."""
    res = Results(spark, root)
    contests = main_contest_rows(res, min_positive).select("eleccion_id", "cargo_id")
    piv = type_pivot(res).join(contests, ["eleccion_id", "cargo_id"], "left_semi")
    elec = circuit_electorate(res.roster).select(*CIRCUIT, F.col("electores").alias("ELECTORES"))
    return piv.join(elec, CIRCUIT, "left").select(
        "eleccion_id", "cargo_id", "distrito_id", "seccion_id", "circuito_id", *VOTE_TYPES, "ELECTORES"
    )


# Quantiles reported by the approximate decile job.
DECILES = [round(i / 10, 1) for i in range(1, 10)]


def electorate_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of electors per table for each election and province (rank error 1/accuracy)."""
    r = Results(spark, root).roster.where(F.col("mesa_electores").isNotNull())
    q = r.groupBy("eleccion_id", "distrito_id").agg(
        F.percentile_approx("mesa_electores", DECILES, accuracy).alias("vals"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in DECILES]).alias("q"), F.col("vals").alias("value"))
    return q.select("eleccion_id", "distrito_id", F.inline(pairs), "n").select(
        "eleccion_id", "distrito_id", F.col("q").cast("double"), F.col("value").cast("bigint"), "n"
    )


def tables_reported_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting tables per election and province (HyperLogLog++)."""
    s = Results(spark, root).staged.where(
        F.col("distrito_id").isNotNull()
        & F.col("seccion_id").isNotNull()
        & F.col("circuito_id").isNotNull()
        & F.col("mesa_id").isNotNull()
    )
    h = F.xxhash64("distrito_id", "seccion_id", "circuito_id", "mesa_id")
    return s.groupBy("eleccion_id", "distrito_id").agg(F.approx_count_distinct(h, rsd).cast("bigint").alias("tables"))


def _circuit_elections(res: Results) -> DataFrame:
    s = res.staged.where(
        F.col("distrito_id").isNotNull() & F.col("seccion_id").isNotNull() & F.col("circuito_id").isNotNull()
    )
    return s.select("distrito_id", "seccion_id", "circuito_id", "eleccion_id").distinct()


def circuit_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Elections each circuit appears in, summarised per province and overall."""
    per = (
        _circuit_elections(Results(spark, root))
        .groupBy("distrito_id", "seccion_id", "circuito_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_prov = describe_by_group(per, ["distrito_id"], "n")
    overall = describe_by_group(per, [], "n").select(F.lit(None).cast("int").alias("distrito_id"), "*")
    return by_prov.unionByName(overall).select(
        "distrito_id",
        F.col("count").cast("bigint"),
        "mean",
        "std",
        F.col("min").cast("bigint"),
        "p25",
        "p50",
        "p75",
        F.col("max").cast("bigint"),
    )


def presence_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Circuit by election grid: one boolean per election id, and the count of elections present."""
    res = Results(spark, root)
    n = res.elections.count()
    per = (
        _circuit_elections(res)
        .groupBy("distrito_id", "seccion_id", "circuito_id")
        .agg(F.collect_set("eleccion_id").alias("ids"))
    )
    grid = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.array_contains("ids", i))
    return per.select(
        "distrito_id", "seccion_id", "circuito_id", grid.alias("presence"), F.size("ids").cast("int").alias("n_elections")
    )


# Roster and circuit electorate as common table expressions.
ROSTER_CTE = CLEAN_RESULTS_CTE + r""",
roster AS (SELECT eleccion_id, distrito_id, seccion_id, circuito_id, mesa_id, max(mesa_electores) AS mesa_electores
           FROM staged WHERE distrito_id IS NOT NULL AND seccion_id IS NOT NULL AND circuito_id IS NOT NULL
             AND mesa_id IS NOT NULL GROUP BY ALL),
circ AS (SELECT eleccion_id, distrito_id, seccion_id, circuito_id,
                CAST(sum(mesa_electores) AS BIGINT) AS electores, count(*) AS mesas FROM roster GROUP BY ALL)
"""

# Electors and tables per election at circuit, section and national level.
ELECTORATE_TOTALS_SQL = "WITH " + ROSTER_CTE + r"""
SELECT CASE WHEN grouping(distrito_id) = 1 THEN 'national' WHEN grouping(circuito_id) = 1 THEN 'section'
            ELSE 'circuit' END AS level,
       eleccion_id, distrito_id, seccion_id, circuito_id,
       CAST(sum(mesa_electores) AS BIGINT) AS electores, count(*) AS mesas
FROM roster
GROUP BY GROUPING SETS ((eleccion_id), (eleccion_id, distrito_id, seccion_id),
                        (eleccion_id, distrito_id, seccion_id, circuito_id))
"""

# Votes per contest and vote type at circuit, section and national level.
VOTES_BY_TYPE_SQL = "WITH " + CLEAN_RESULTS_CTE + r"""
SELECT CASE WHEN grouping(distrito_id) = 1 THEN 'national' WHEN grouping(circuito_id) = 1 THEN 'section'
            ELSE 'circuit' END AS level,
       eleccion_id, cargo_id, distrito_id, seccion_id, circuito_id, votos_tipo,
       CAST(sum(votos_cantidad) AS BIGINT) AS votos
FROM fact
GROUP BY GROUPING SETS ((eleccion_id, cargo_id, votos_tipo), (eleccion_id, cargo_id, distrito_id, seccion_id, votos_tipo),
                        (eleccion_id, cargo_id, distrito_id, seccion_id, circuito_id, votos_tipo))
"""

# One vote column per vote type per contest and circuit.
VOTE_TYPE_PIVOT_SQL = "WITH " + CLEAN_RESULTS_CTE + r"""
SELECT eleccion_id, cargo_id, distrito_id, seccion_id, circuito_id,
  CAST(sum(votos_cantidad) FILTER (WHERE votos_tipo = 'POSITIVO') AS BIGINT) AS POSITIVO,
  CAST(sum(votos_cantidad) FILTER (WHERE votos_tipo = 'BLANCO') AS BIGINT) AS BLANCO,
  CAST(sum(votos_cantidad) FILTER (WHERE votos_tipo = 'NULO') AS BIGINT) AS NULO,
  CAST(sum(votos_cantidad) FILTER (WHERE votos_tipo = 'IMPUGNADO') AS BIGINT) AS IMPUGNADO,
  CAST(sum(votos_cantidad) FILTER (WHERE votos_tipo = 'RECURRIDO') AS BIGINT) AS RECURRIDO
FROM fact GROUP BY ALL
"""

# Positive votes over circuit electors per contest.
TURNOUT_SQL = "WITH " + ROSTER_CTE + r""",
pos AS (SELECT eleccion_id, cargo_id, distrito_id, seccion_id, circuito_id,
               CAST(sum(CASE WHEN votos_tipo = 'POSITIVO' THEN votos_cantidad ELSE 0 END) AS BIGINT) AS positivos
        FROM fact GROUP BY ALL)
SELECT p.*, c.electores, p.positivos / NULLIF(c.electores, 0) AS turnout
FROM pos p LEFT JOIN circ c USING (eleccion_id, distrito_id, seccion_id, circuito_id)
"""

# Summary of electors per polling table for each election.
DESCRIBE_ELECTORS_SQL = "WITH " + ROSTER_CTE + r"""
SELECT eleccion_id, count(mesa_electores) AS count, avg(mesa_electores) AS mean, stddev_samp(mesa_electores) AS std,
       min(mesa_electores) AS min, quantile_cont(mesa_electores, 0.25) AS p25,
       quantile_cont(mesa_electores, 0.5) AS p50, quantile_cont(mesa_electores, 0.75) AS p75,
       max(mesa_electores) AS max
FROM roster WHERE mesa_electores IS NOT NULL GROUP BY ALL
"""

# Circuits by electorate with rank and cumulative share per election.
CONCENTRATION_CURVE_SQL = "WITH " + ROSTER_CTE + r""",
c0 AS (SELECT eleccion_id, distrito_id, seccion_id, circuito_id, COALESCE(electores, 0) AS electores FROM circ)
SELECT eleccion_id, distrito_id, seccion_id, circuito_id, electores,
  row_number() OVER w - 1 AS rank,
  sum(electores) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    / NULLIF(sum(electores) OVER (PARTITION BY eleccion_id), 0) AS cum_share
FROM c0
WINDOW w AS (PARTITION BY eleccion_id ORDER BY electores DESC, distrito_id, seccion_id, circuito_id)
"""
