"""Census tracts, electorate against population, and the turnout model.

Tract codes arrive in three shapes: 9-digit text in the tract table, an
integer (leading zeros lost) in the counts, and unpadded text in the
tract-to-section bridge; each join states which form it compares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.codes import pad_code
from urna.functions.names import normalize_name
from urna.operators.aggregates import first_non_null, most_frequent
from urna.plans.dimensions import sections_dim
from urna.plans.results import Results

DEFAULT_MODEL_ELECTION = (2021, "GENERAL", "PROVISORIO", "NORMAL")


def tract_counts(res: Results) -> DataFrame:
    """Tracts joined to their census counts (``censo_radios.radio`` equals the tract code's value)."""
    radios = res.table("radios").withColumn("__code", F.col("radio").cast("bigint"))
    counts = res.table("censo_radios").withColumnRenamed("radio", "__code")
    return radios.join(counts, "__code", "inner")


def department_code() -> F.Column:
    return F.concat(pad_code(F.col("PROV").cast("string"), 2), pad_code(F.col("DPTO").cast("string"), 3))


def census_departments(res: Results) -> DataFrame:
    t = tract_counts(res).withColumn("in1_dpto", department_code())
    sums = t.groupBy("in1_dpto").agg(
        F.sum("varon").alias("varon"),
        F.sum("mujer").alias("mujer"),
        F.sum("total").alias("total"),
        F.count(F.lit(1)).alias("radios"),
    )
    names = most_frequent(t, ["in1_dpto"], "NOMDPTO")
    return sums.join(names, "in1_dpto", "left").select("in1_dpto", "NOMDPTO", "varon", "mujer", "total", "radios")


def census_department_totals(spark: SparkSession, root: str) -> DataFrame:
    """Census persons by sex summed from tracts to map departments."""
    return census_departments(Results(spark, root))


def province_codes(spark: SparkSession, root: str) -> DataFrame:
    """Electoral province id to 2-digit map province code, from the tract table."""
    r = Results(spark, root).table("radios").select(
        F.col("IDPROV").alias("distrito_id"), pad_code(F.col("PROV").cast("string"), 2).alias("in1_prov"), "NOMPROV"
    )
    return most_frequent(r, ["distrito_id", "in1_prov"], "NOMPROV").select("distrito_id", "in1_prov", "NOMPROV")


def bridged_tracts(res: Results) -> DataFrame:
    """Bridge rows with the padded tract code, matched to the tract table where possible."""
    b = res.table("radio_seccion").withColumn("radio", pad_code(F.col("COD_2010"), 9))
    return b.join(res.table("radios").drop("PROV_REF_ID"), "radio", "left")


def section_regions(spark: SparkSession, root: str) -> DataFrame:
    """First non-null region and department name per section, by smallest tract code."""
    res = Results(spark, root)
    b = bridged_tracts(res)
    firsts = first_non_null(b, ["distrito_id", "seccion_id"], ["Region", "NOMDPTO"], ["radio"])
    n = b.groupBy("distrito_id", "seccion_id").agg(F.count(F.lit(1)).alias("n_radios"))
    return n.join(firsts, ["distrito_id", "seccion_id"], "left").select(
        "distrito_id", "seccion_id", "Region", "NOMDPTO", "n_radios"
    )


def section_population(res: Results) -> DataFrame:
    """Census totals per section over bridged tracts that have counts."""
    b = res.table("radio_seccion").withColumn("radio", pad_code(F.col("COD_2010"), 9)).select(
        "radio", "distrito_id", "seccion_id"
    )
    t = tract_counts(res).select("radio", "mujer", "total")
    return (
        b.join(t, "radio", "inner")
        .groupBy("distrito_id", "seccion_id")
        .agg(F.sum("total").alias("poblacion"), F.sum("mujer").alias("mujer"))
    )


def section_electorate(res: Results) -> DataFrame:
    return res.roster.groupBy("eleccion_id", "distrito_id", "seccion_id").agg(
        F.sum("mesa_electores").alias("electores")
    )


def population_ratios(res: Results) -> DataFrame:
    from pyspark.sql import Window

    j = section_electorate(res).where(F.col("electores").isNotNull()).join(
        section_population(res).where(F.col("poblacion").isNotNull()), ["distrito_id", "seccion_id"], "inner"
    )
    ratio = F.try_divide(F.col("poblacion").cast("double"), F.col("electores").cast("double"))
    return j.withColumn("ratio", ratio).withColumn(
        "mean_ratio", F.avg("ratio").over(Window.partitionBy("eleccion_id"))
    )


def population_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Census population over electors per election and section, with the election mean."""
    return population_ratios(Results(spark, root)).select(
        "eleccion_id", "distrito_id", "seccion_id", "electores", "poblacion", "ratio", "mean_ratio"
    )


def census_sex_shares(spark: SparkSession, root: str) -> DataFrame:
    """Census share of men and of women per map department, beside each election's electors there."""
    res = Results(spark, root)
    departments = res.table("seccion_dpto").select("distrito_id", "seccion_id", "in1_dpto").distinct()
    electors = section_electorate(res).join(departments, ["distrito_id", "seccion_id"])
    electors = electors.groupBy("eleccion_id", "in1_dpto").agg(F.sum("electores").alias("electores"))
    per_head = lambda c: F.try_divide(F.col(c).cast("double"), F.col("total").cast("double"))
    return electors.join(census_departments(res), "in1_dpto").select(
        "eleccion_id",
        "in1_dpto",
        "NOMDPTO",
        "varon",
        "mujer",
        "total",
        per_head("varon").alias("share_varon"),
        per_head("mujer").alias("share_mujer"),
        "electores",
        per_head("electores").alias("electores_per_head"),
    )


def population_outliers(spark: SparkSession, root: str, band: float = 0.25, quantile: float = 0.7) -> DataFrame:
    """Departments whose mean electors per head is more than ``band`` from 1 and whose electorate is large."""
    res = Results(spark, root)
    dpto = res.table("seccion_dpto").select("distrito_id", "seccion_id", "in1_dpto").distinct()
    e = (
        section_electorate(res)
        .join(dpto, ["distrito_id", "seccion_id"], "inner")
        .groupBy("eleccion_id", "in1_dpto")
        .agg(F.sum("electores").alias("electores"))
    )
    pop = census_departments(res).select("in1_dpto", F.col("total").alias("poblacion"))
    eph = e.join(pop, "in1_dpto", "left").withColumn(
        "eph", F.try_divide(F.col("electores").cast("double"), F.col("poblacion").cast("double"))
    )
    means = eph.groupBy("in1_dpto").agg(
        F.avg("eph").alias("mean_eph"), F.avg(F.col("electores").cast("double")).alias("mean_electores")
    )
    # One number: the interpolated quantile of department mean electorates.
    cut = means.agg(F.percentile("mean_electores", quantile)).first()[0]
    if cut is None:
        return means.limit(0).select("in1_dpto", "mean_eph", "mean_electores")
    return means.where(
        (F.abs(F.col("mean_eph") - 1) > F.lit(band)) & (F.col("mean_electores") > F.lit(float(cut)))
    ).select("in1_dpto", "mean_eph", "mean_electores")


def name_mismatches(spark: SparkSession, root: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Sections whose electoral name differs from the bridge name; a missing name counts as different."""
    res = Results(spark, root)
    elect = sections_dim(res).select("distrito_id", "seccion_id", F.col("seccion_nombre").alias("nombre_electoral"))
    if aliases:
        m = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        elect = elect.withColumn("nombre_electoral", F.coalesce(F.try_element_at(m, "nombre_electoral"), "nombre_electoral"))
    bridge = res.table("radio_seccion").select(
        "distrito_id", "seccion_id", normalize_name("seccion_nombre").alias("nombre_censo")
    )
    censo = most_frequent(bridge, ["distrito_id", "seccion_id"], "nombre_censo")
    j = elect.join(censo, ["distrito_id", "seccion_id"], "left")
    differs = F.coalesce(F.col("nombre_electoral") != F.col("nombre_censo"), F.lit(True))
    return j.where(differs).select("distrito_id", "seccion_id", "nombre_electoral", "nombre_censo")


def _normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def fit_logit(units: DataFrame, y: str, features: Sequence[str]) -> DataFrame:
    """Binomial GLM with logit link on a fractional response, fitted by MLlib's distributed IRLS.

    Returns one row per term: estimate, standard error from the inverse
    Fisher information, z, two-sided normal p-value and the normal CDF of
    the estimate.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    spark = units.sparkSession
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        units.select(F.col(y).cast("double").alias("label"), *[F.col(c).cast("double") for c in features])
    )
    model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100, tol=1e-10).fit(data)
    se = model.summary.coefficientStandardErrors
    est = [model.intercept, *model.coefficients.toArray().tolist()]
    errs = [se[-1], *se[:-1]]
    rows = []
    for term, b, s in zip(["intercept", *features], est, errs):
        z = b / s if s else float("nan")
        rows.append((term, float(b), float(s), float(z), float(math.erfc(abs(z) / math.sqrt(2.0))), _normal_cdf(b)))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double, normal_cdf double")


def turnout_regression(
    spark: SparkSession, root: str, election: Sequence = DEFAULT_MODEL_ELECTION, cargo_id: int = 3
) -> DataFrame:
    """Logit of section turnout fraction on the census share of women."""
    res = Results(spark, root)
    eid = res.election_id(*election)
    eid = -1 if eid is None else eid
    pos = (
        res.fact.where(
            (F.col("eleccion_id") == eid) & (F.col("cargo_id") == cargo_id) & (F.col("votos_tipo") == "POSITIVO")
        )
        .groupBy("distrito_id", "seccion_id")
        .agg(F.sum("votos_cantidad").alias("positivos"))
    )
    units = (
        population_ratios(res)
        .where(F.col("eleccion_id") == eid)
        .join(pos, ["distrito_id", "seccion_id"], "left")
        .select(
            F.try_divide(F.coalesce("positivos", F.lit(0)).cast("double"), F.col("electores").cast("double")).alias("y"),
            F.try_divide(F.col("mujer").cast("double"), F.col("poblacion").cast("double")).alias("share_mujer"),
        )
        .where(F.col("y").between(0.0, 1.0) & F.col("share_mujer").isNotNull())
    )
    return fit_logit(units, "y", ["share_mujer"])


# Census persons by sex summed from tracts to map departments.
CENSUS_DEPARTMENT_TOTALS_SQL = r"""
WITH t AS (SELECT lpad(CAST(r.PROV AS VARCHAR), 2, '0') || lpad(CAST(r.DPTO AS VARCHAR), 3, '0') AS in1_dpto,
                  r.NOMDPTO, c.varon, c.mujer, c.total
           FROM radios r JOIN censo_radios c ON c.radio = CAST(r.radio AS BIGINT)),
c AS (SELECT in1_dpto, NOMDPTO, count(*) AS cnt FROM t WHERE NOMDPTO IS NOT NULL GROUP BY in1_dpto, NOMDPTO),
n AS (SELECT in1_dpto, NOMDPTO FROM (SELECT in1_dpto, NOMDPTO, row_number() OVER (PARTITION BY in1_dpto
        ORDER BY cnt DESC, NOMDPTO) AS rn FROM c) WHERE rn = 1)
SELECT in1_dpto, n.NOMDPTO, CAST(sum(varon) AS BIGINT) AS varon, CAST(sum(mujer) AS BIGINT) AS mujer,
       CAST(sum(total) AS BIGINT) AS total, count(*) AS radios
FROM t LEFT JOIN n USING (in1_dpto) GROUP BY in1_dpto, n.NOMDPTO
"""
