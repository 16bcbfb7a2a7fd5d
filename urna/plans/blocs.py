"""Party, bloc and contest totals.

A bloc (``fuerza``) is looked up by the party's canonical name in the bloc
labels; the no-party code ``000000`` and every non-positive vote fall in
``NO POSITIVOS``, and unlabelled parties in ``OTROS``.  Vote facts are first
aggregated to the circuit level and only then joined to the classification,
so the join sees one row per circuit and party instead of per polling table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.functions.codes import NO_PARTY, normalize_party_id, strip
from urna.functions.numbers import round_half_even, si_label
from urna.operators.frames import top_k_per_group, vote_share
from urna.operators.rollups import rollup_levels
from urna.plans.results import CLEAN_RESULTS_CTE, Results, positive_only

NO_POSITIVE = "NO POSITIVOS"
UNLABELLED = "OTROS"
PARTY_KEY = ["eleccion_id", "distrito_id", "agrupacion_id"]
LEVELS = [
    ("circuit", ["eleccion_id", "cargo_id", "distrito_id", "seccion_id", "circuito_id", "fuerza"]),
    ("section", ["eleccion_id", "cargo_id", "distrito_id", "seccion_id", "fuerza"]),
    ("province", ["eleccion_id", "cargo_id", "distrito_id", "fuerza"]),
    ("national", ["eleccion_id", "cargo_id", "fuerza"]),
]
BLOC_KEYS = ["eleccion_id", "cargo_id", "distrito_id", "seccion_id", "circuito_id", "fuerza"]


def classify_blocs(parties: DataFrame, labels: DataFrame) -> DataFrame:
    """Bloc per party by exact name: ``000000`` is NO POSITIVOS; no or blank label is OTROS."""
    lab = labels.select("agrupacion_nombre", F.col("fuerza").alias("__label"))
    j = parties.join(lab, "agrupacion_nombre", "left")
    fuerza = (
        F.when(F.col("agrupacion_id") == NO_PARTY, F.lit(NO_POSITIVE))
        .when(F.col("__label").isNull() | (strip("__label") == ""), F.lit(UNLABELLED))
        .otherwise(F.col("__label"))
    )
    return j.withColumn("fuerza", fuerza).drop("__label")


def bloc_classes(res: Results) -> DataFrame:
    """One row per (election, province, party id) seen: canonical name and bloc."""
    return classify_blocs(res.parties, res.table("bloc_labels")).select(*PARTY_KEY, "agrupacion_nombre", "fuerza")


def circuit_party_votes(res: Results) -> DataFrame:
    """Votes per election, office, circuit, party and positive flag."""
    return (
        res.fact.withColumn("positivo", F.col("votos_tipo") == "POSITIVO")
        .groupBy("eleccion_id", "cargo_id", "distrito_id", "seccion_id", "circuito_id", "agrupacion_id", "positivo")
        .agg(F.sum("votos_cantidad").alias("votos"))
    )


def circuit_bloc_votes(res: Results) -> DataFrame:
    """Votes per election, office, circuit and bloc (the finest bloc level)."""
    cls = bloc_classes(res).select(*PARTY_KEY, F.col("fuerza").alias("__f"))
    j = circuit_party_votes(res).join(cls, PARTY_KEY, "left")
    fuerza = F.when(~F.col("positivo"), F.lit(NO_POSITIVE)).otherwise(F.coalesce("__f", F.lit(UNLABELLED)))
    return j.groupBy(*LEVELS[0][1][:-1], fuerza.alias("fuerza")).agg(F.sum("votos").alias("votos"))


def bloc_levels(res: Results, levels: Sequence[str] = ("circuit", "section", "province", "national")) -> DataFrame:
    return rollup_levels(circuit_bloc_votes(res), LEVELS, BLOC_KEYS, ["votos"], emit=levels)


def bloc_classification(spark: SparkSession, root: str) -> DataFrame:
    """Canonical name and bloc of each party per election and province."""
    return bloc_classes(Results(spark, root))


def bloc_totals(spark: SparkSession, root: str) -> DataFrame:
    """Votes per contest and bloc at national, province, section and circuit level."""
    return bloc_levels(Results(spark, root))


def province_bloc_shares(res: Results) -> DataFrame:
    prov = bloc_levels(res, ("province",)).drop("level", "seccion_id", "circuito_id")
    return vote_share(prov, ["eleccion_id", "cargo_id", "distrito_id"], "votos")


def bloc_vote_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each bloc per province and contest, blank and void votes in the total."""
    return province_bloc_shares(Results(spark, root)).select(
        "eleccion_id", "cargo_id", "distrito_id", "fuerza", "votos", "share"
    )


def national_blocs(res: Results) -> DataFrame:
    return bloc_levels(res, ("national",)).select("eleccion_id", "cargo_id", "fuerza", "votos")


def office_ids(res: Results, tags: Sequence[str]) -> DataFrame:
    return res.table("cargo_tags").where(F.col("cargo_tag").isin(list(tags))).select("cargo_id")


def major_contest_rows(res: Results, offices: Sequence[str] = ("PR", "DN"), min_votes: int = 10_000_000) -> DataFrame:
    nat = national_blocs(res).join(office_ids(res, offices), "cargo_id", "left_semi")
    return (
        nat.groupBy("eleccion_id", "cargo_id")
        .agg(F.sum("votos").alias("votos"), F.sort_array(F.collect_set("fuerza")).alias("blocs"))
        .where(F.col("votos") > F.lit(min_votes))
        .select("eleccion_id", "cargo_id", "votos", "blocs", F.size("blocs").alias("n_blocs"))
    )


def major_contests(
    spark: SparkSession, root: str, offices: Sequence[str] = ("PR", "DN"), min_votes: int = 10_000_000
) -> DataFrame:
    """Presidential and national-deputy contests above ``min_votes``, with their sorted bloc list."""
    return major_contest_rows(Results(spark, root), offices, min_votes)


def main_contest_rows(res: Results, min_positive: int = 15_900_000) -> DataFrame:
    return (
        res.fact.groupBy("eleccion_id", "cargo_id")
        .agg(
            F.sum(F.when(F.col("votos_tipo") == "POSITIVO", F.col("votos_cantidad")).otherwise(0)).alias("positivos"),
            F.sum("votos_cantidad").alias("votos"),
        )
        .where(F.col("positivos") > F.lit(min_positive))
    )


def main_contests(spark: SparkSession, root: str, min_positive: int = 15_900_000) -> DataFrame:
    """Contests whose positive votes exceed ``min_positive``."""
    return main_contest_rows(Results(spark, root), min_positive)


def party_totals(spark: SparkSession, root: str) -> DataFrame:
    """Votes per contest and party (level ``party``) and per contest (level ``contest``)."""
    res = Results(spark, root)
    party = res.fact.groupBy("eleccion_id", "cargo_id", "agrupacion_id").agg(F.sum("votos_cantidad").alias("votos"))
    contest = party.groupBy("eleccion_id", "cargo_id").agg(F.sum("votos").alias("votos"))
    return party.select(F.lit("party").alias("level"), "eleccion_id", "cargo_id", "agrupacion_id", "votos").unionByName(
        contest.select(
            F.lit("contest").alias("level"),
            "eleccion_id",
            "cargo_id",
            F.lit(None).cast("string").alias("agrupacion_id"),
            "votos",
        )
    )


def bloc_label_review(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top ``k`` parties per contest and province by positive votes, with name and bloc."""
    res = Results(spark, root)
    votes = (
        positive_only(res.fact)
        .groupBy("eleccion_id", "cargo_id", "distrito_id", "agrupacion_id")
        .agg(F.sum("votos_cantidad").alias("votos"))
    )
    top = top_k_per_group(votes, ["eleccion_id", "cargo_id", "distrito_id"], "votos", k, ["agrupacion_id"])
    return top.join(bloc_classes(res), PARTY_KEY, "left").select(
        "eleccion_id", "cargo_id", "distrito_id", "agrupacion_id", "agrupacion_nombre", "fuerza", "votos", "rank"
    )


def national_bloc_report(spark: SparkSession, root: str) -> DataFrame:
    """National bloc totals with thousands, percent of the contest and a short label."""
    nat = national_blocs(Results(spark, root))
    total = F.sum("votos").over(Window.partitionBy("eleccion_id", "cargo_id"))
    return nat.select(
        "eleccion_id",
        "cargo_id",
        "fuerza",
        "votos",
        round_half_even(F.col("votos") / F.lit(1000.0), 1).alias("votos_miles"),
        round_half_even(F.try_divide(F.col("votos") * F.lit(100.0), total), 1).alias("pct"),
        si_label("votos").alias("label"),
    )


def party_code_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Normalised code of every distinct raw party id, with its row count."""
    raw = Results(spark, root).raw
    return (
        raw.groupBy(F.col("agrupacion_id").alias("raw_id"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .select("raw_id", normalize_party_id("raw_id").alias("agrupacion_id"), "filas")
    )


def party_name_variants(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Distinct delivered spellings of each party id, sorted; cut to ``limit`` if given."""
    raw = Results(spark, root).raw
    v = (
        raw.where(F.col("agrupacion_nombre").isNotNull())
        .select(normalize_party_id("agrupacion_id").alias("agrupacion_id"), "agrupacion_nombre")
        .distinct()
        .groupBy("agrupacion_id")
        .agg(F.sort_array(F.collect_list("agrupacion_nombre")).alias("all"))
    )
    variants = F.slice("all", 1, limit) if limit else F.col("all")
    return v.select("agrupacion_id", variants.alias("variants"), F.size("all").cast("bigint").alias("n_variants"))


def dependency_violations(
    spark: SparkSession,
    root: str,
    keys: Sequence[str] = PARTY_KEY,
    attr: str = "agrupacion_nombre",
) -> DataFrame:
    """Keys carrying several distinct (trimmed, non-null) values of ``attr``."""
    staged = Results(spark, root).staged.where(F.col("distrito_id").isNotNull())
    d = staged.select(*keys, strip(attr).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    return (
        d.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_values"), F.sort_array(F.collect_list("__v")).alias("values"))
        .where(F.col("n_values") > 1)
    )


def top_parties_cumulative(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top ``k`` parties of every contest with a running percentage over that subset."""
    res = Results(spark, root)
    votes = (
        positive_only(res.fact)
        .groupBy("eleccion_id", "cargo_id", "agrupacion_id")
        .agg(F.sum("votos_cantidad").alias("votos"))
    )
    top = top_k_per_group(votes, ["eleccion_id", "cargo_id"], "votos", k, ["agrupacion_id"])
    # The kept subset has k rows per contest, so one ordered window over it is small.
    order = Window.orderBy(F.desc("votos"), "eleccion_id", "cargo_id", "agrupacion_id")
    running = F.sum("votos").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("votos").over(Window.partitionBy(F.lit(1)))
    return top.select(
        "eleccion_id",
        "cargo_id",
        "agrupacion_id",
        "votos",
        "rank",
        F.try_divide(running * F.lit(100.0), total).alias("cum_pct"),
    )


def party_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Each party's rank by positive votes per election, office and province, and its change of rank.

    ``prev_eleccion_id`` is the previous election (by ``eleccion_id``) with results for the same
    office in the same province; ``rank_change`` is the previous rank minus the current one
    (positive when the party moved up) and is null when the party had no votes there then.
    Tied vote counts share a rank.  Windows run over aggregated rows, one per party and
    election within an office and province, so their groups do not grow with the raw data.
    """
    res = Results(spark, root)
    contest = ["eleccion_id", "cargo_id", "distrito_id"]
    votes = positive_only(res.fact).groupBy(*contest, "agrupacion_id").agg(F.sum("votos_cantidad").alias("votos"))
    ranked = votes.withColumn("rank", F.rank().over(Window.partitionBy(*contest).orderBy(F.desc("votos"))))
    earlier = Window.partitionBy("cargo_id", "distrito_id").orderBy("eleccion_id").rangeBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("prev_eleccion_id", F.max("eleccion_id").over(earlier))
    # The party's own previous row counts only when it is from the previous election held there.
    own = Window.partitionBy("cargo_id", "distrito_id", "agrupacion_id").orderBy("eleccion_id")
    prev_rank = F.when(F.lag("eleccion_id").over(own) == F.col("prev_eleccion_id"), F.lag("rank").over(own))
    return ranked.select(
        *contest,
        "agrupacion_id",
        "votos",
        "rank",
        "prev_eleccion_id",
        prev_rank.alias("prev_rank"),
    ).withColumn("rank_change", F.col("prev_rank") - F.col("rank"))


DEFAULT_LIST_ELECTION = (2023, "PASO", "PROVISORIO", "NORMAL")


def top_lists(spark: SparkSession, root: str, election: Sequence = DEFAULT_LIST_ELECTION, n: int = 20) -> DataFrame:
    """The ``n`` lists with the largest national positive totals in one election, all offices."""
    res = Results(spark, root)
    votes = (
        positive_only(res.votes_of(election))
        .groupBy("agrupacion_id", "lista_numero")
        .agg(F.sum("votos_cantidad").alias("votos"))
    )
    order = [F.desc("votos"), F.asc("agrupacion_id"), F.asc_nulls_last("lista_numero")]
    top = votes.orderBy(*order).limit(n)
    return top.select(
        "agrupacion_id", "lista_numero", "votos", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


# Party names and blocs per election, province and party id, as common table expressions.
BLOC_CLASSES_CTE = CLEAN_RESULTS_CTE + r""",
seen AS (SELECT DISTINCT eleccion_id, distrito_id, agrupacion_id FROM staged WHERE distrito_id IS NOT NULL),
name_counts AS (SELECT eleccion_id, distrito_id, agrupacion_id, trim(agrupacion_nombre) AS nm, count(*) AS c
                FROM staged WHERE distrito_id IS NOT NULL AND agrupacion_nombre IS NOT NULL GROUP BY ALL),
names AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY eleccion_id, distrito_id, agrupacion_id
            ORDER BY c DESC, nm) AS rn FROM name_counts) WHERE rn = 1),
cls AS (SELECT s.eleccion_id, s.distrito_id, s.agrupacion_id, n.nm AS agrupacion_nombre,
          CASE WHEN s.agrupacion_id = '000000' THEN 'NO POSITIVOS'
               WHEN l.fuerza IS NULL OR trim(l.fuerza) = '' THEN 'OTROS' ELSE l.fuerza END AS fuerza
        FROM seen s LEFT JOIN names n USING (eleccion_id, distrito_id, agrupacion_id)
        LEFT JOIN bloc_labels l ON l.agrupacion_nombre = n.nm),
fact_blocs AS (SELECT f.*, CASE WHEN f.votos_tipo <> 'POSITIVO' THEN 'NO POSITIVOS' ELSE c.fuerza END AS fuerza
               FROM fact f LEFT JOIN cls c USING (eleccion_id, distrito_id, agrupacion_id))
"""

# Bloc of each party per election and province.
BLOC_CLASSIFICATION_SQL = "WITH " + BLOC_CLASSES_CTE + " SELECT * FROM cls"

# Bloc share per province and contest, blank and void votes in the denominator.
BLOC_VOTE_SHARE_SQL = "WITH " + BLOC_CLASSES_CTE + r""",
p AS (SELECT eleccion_id, cargo_id, distrito_id, fuerza, CAST(sum(votos_cantidad) AS BIGINT) AS votos
      FROM fact_blocs GROUP BY ALL)
SELECT *, votos / NULLIF(sum(votos) OVER (PARTITION BY eleccion_id, cargo_id, distrito_id), 0) AS share FROM p
"""

# Bloc votes per contest at national, province, section and circuit level.
BLOC_TOTALS_SQL = "WITH " + BLOC_CLASSES_CTE + r"""
SELECT CASE WHEN grouping(distrito_id) = 1 THEN 'national' WHEN grouping(seccion_id) = 1 THEN 'province'
            WHEN grouping(circuito_id) = 1 THEN 'section' ELSE 'circuit' END AS level,
       eleccion_id, cargo_id, distrito_id, seccion_id, circuito_id, fuerza,
       CAST(sum(votos_cantidad) AS BIGINT) AS votos
FROM fact_blocs
GROUP BY GROUPING SETS ((eleccion_id, cargo_id, fuerza), (eleccion_id, cargo_id, distrito_id, fuerza),
  (eleccion_id, cargo_id, distrito_id, seccion_id, fuerza),
  (eleccion_id, cargo_id, distrito_id, seccion_id, circuito_id, fuerza))
"""

# Votes per contest and party, plus the contest total.
PARTY_TOTALS_SQL = "WITH " + CLEAN_RESULTS_CTE + r"""
SELECT 'party' AS level, eleccion_id, cargo_id, agrupacion_id, CAST(sum(votos_cantidad) AS BIGINT) AS votos
FROM fact GROUP BY ALL
UNION ALL
SELECT 'contest', eleccion_id, cargo_id, NULL, CAST(sum(votos_cantidad) AS BIGINT) FROM fact GROUP BY ALL
"""

# Party ranks per contest in a province, joined to the same party's rank in the previous election held there.
PARTY_RANKINGS_SQL = "WITH " + CLEAN_RESULTS_CTE + r""",
v AS (
  SELECT eleccion_id, cargo_id, distrito_id, agrupacion_id, CAST(sum(votos_cantidad) AS BIGINT) AS votos
  FROM fact WHERE votos_tipo = 'POSITIVO' GROUP BY ALL
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY eleccion_id, cargo_id, distrito_id ORDER BY votos DESC) AS INTEGER) AS rnk FROM v),
h AS (SELECT DISTINCT eleccion_id, cargo_id, distrito_id FROM v),
p AS (
  SELECT eleccion_id, cargo_id, distrito_id,
         lag(eleccion_id) OVER (PARTITION BY cargo_id, distrito_id ORDER BY eleccion_id) AS prev_eleccion_id
  FROM h
)
SELECT r.eleccion_id, r.cargo_id, r.distrito_id, r.agrupacion_id, r.votos, r.rnk AS "rank",
       p.prev_eleccion_id, b.rnk AS prev_rank, b.rnk - r.rnk AS rank_change
FROM r JOIN p USING (eleccion_id, cargo_id, distrito_id)
LEFT JOIN r b ON b.eleccion_id = p.prev_eleccion_id AND b.cargo_id = r.cargo_id
  AND b.distrito_id = r.distrito_id AND b.agrupacion_id IS NOT DISTINCT FROM r.agrupacion_id
"""

# Normalised code of every distinct raw party id.
PARTY_CODE_NORMALIZATION_SQL = r"""
SELECT agrupacion_id AS raw_id,
  CASE WHEN agrupacion_id IS NULL THEN '000000'
       WHEN regexp_full_match(trim(agrupacion_id), '[0-9]+(\.[0-9]*)?') THEN
         lpad(CAST(CAST(regexp_extract(trim(agrupacion_id), '^([0-9]+)', 1) AS HUGEINT) AS VARCHAR),
              CAST(greatest(6, length(CAST(CAST(regexp_extract(trim(agrupacion_id), '^([0-9]+)', 1) AS HUGEINT) AS VARCHAR))) AS INTEGER), '0')
       ELSE trim(agrupacion_id) END AS agrupacion_id,
  count(*) AS filas
FROM poll_results GROUP BY agrupacion_id
"""

# Contests whose positive votes exceed 15,900,000.
MAIN_CONTESTS_SQL = "WITH " + CLEAN_RESULTS_CTE + r"""
SELECT eleccion_id, cargo_id,
       CAST(sum(CASE WHEN votos_tipo = 'POSITIVO' THEN votos_cantidad ELSE 0 END) AS BIGINT) AS positivos,
       CAST(sum(votos_cantidad) AS BIGINT) AS votos
FROM fact GROUP BY ALL HAVING sum(CASE WHEN votos_tipo = 'POSITIVO' THEN votos_cantidad ELSE 0 END) > 15900000
"""


def name_words(names: DataFrame, name: str) -> DataFrame:
    """``name``, each of its distinct words as ``word``, and how many it has; case and accents don't count."""
    found = F.explode(F.regexp_extract_all(F.col(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    words = names.select(name, found.alias("word")).withColumn("word", F.collate("word", "UNICODE_CI_AI")).distinct()
    return words.join(words.groupBy(name).agg(F.count(F.lit(1)).alias(f"{name}_words")), name)


def bloc_label_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For each party name without a bloc, the bloc of the labelled name that shares most of its words."""
    res = Results(spark, root)
    labels = res.table("bloc_labels").where("agrupacion_nombre IS NOT NULL").where(strip("fuerza") != "")
    labels = labels.select(F.col("agrupacion_nombre").alias("sugerido"), "fuerza", "votos_cantidad")
    parties = res.parties.where((F.col("agrupacion_id") != NO_PARTY) & F.col("agrupacion_nombre").isNotNull())
    parties = parties.join(labels, parties["agrupacion_nombre"] == labels["sugerido"], "left_anti")
    by_party = positive_only(res.fact).groupBy(*PARTY_KEY).agg(F.sum("votos_cantidad").alias("votos"))
    names = parties.join(by_party, PARTY_KEY, "left").groupBy("agrupacion_nombre").agg(F.coalesce(F.sum("votos"), F.lit(0)).alias("votos"))

    shared = name_words(names, "agrupacion_nombre").join(name_words(labels.select("sugerido").distinct(), "sugerido"), "word")
    shared = shared.groupBy("agrupacion_nombre", "sugerido", "agrupacion_nombre_words", "sugerido_words").agg(F.count(F.lit(1)).alias("both"))
    likeness = F.col("both") / (F.col("agrupacion_nombre_words") + F.col("sugerido_words") - F.col("both"))
    best = Window.partitionBy("agrupacion_nombre").orderBy(F.desc("parecido"), F.desc_nulls_last("votos_cantidad"), "sugerido", "fuerza")
    ranked = shared.withColumn("parecido", likeness).join(labels, "sugerido").withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    return names.join(ranked.select("agrupacion_nombre", "sugerido", "fuerza", "parecido"), "agrupacion_nombre", "left").select(
        "agrupacion_nombre", "votos", "sugerido", "fuerza", F.coalesce("parecido", F.lit(0.0)).alias("parecido")
    )
