"""What the election jobs return, against plain versions over the same cleaned rows and worked examples."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from table_folder import data_dir
from urna.plans import census, dimensions, electorate
from urna.plans.results import Results

CIRCUIT = ("distrito_id", "seccion_id", "circuito_id")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def title(name):
    return "".join(c.upper() if not i or not name[i - 1].isalpha() else c.lower() for i, c in enumerate(name)).strip() if name and name.strip() else None


def usual(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v), default=None)


def test_presence_and_persistence_of_circuits(spark, root):
    res = Results(spark, root)
    seen = defaultdict(set)
    for r in res.staged.select(*CIRCUIT, "eleccion_id").distinct().collect():
        if None not in r[:3]:
            seen[tuple(r[:3])].add(r["eleccion_id"])
    n = res.elections.count()
    expected = [(*c, [e in held for e in range(n)], len(held)) for c, held in seen.items()]
    assert rows(electorate.presence_matrix(spark, root)) == sorted(expected, key=repr)
    counts = defaultdict(list)
    for c, held in seen.items():
        counts[c[0]].append(len(held))
        counts[None].append(len(held))
    got = {r["distrito_id"]: r for r in electorate.circuit_persistence(spark, root).collect()}
    assert got.keys() == counts.keys()
    for province, ns in counts.items():
        r = got[province]
        assert (r["count"], r["min"], r["max"], r["p50"]) == (len(ns), min(ns), max(ns), statistics.median(ns))
        assert r["mean"] == pytest.approx(statistics.mean(ns))
        assert r["std"] == (pytest.approx(statistics.stdev(ns)) if len(ns) > 1 else None)


def test_place_tables_have_the_most_frequent_name(spark, root):
    staged = Results(spark, root).staged
    names = defaultdict(list)
    for r in staged.select("eleccion_id", "distrito_id", "distrito_nombre").distinct().collect():
        names[r["distrito_id"]].append(title(r["distrito_nombre"]))
    assert rows(dimensions.province_dimension(spark, root)) == sorted(((p, usual(v)) for p, v in names.items() if p is not None), key=repr)
    names = defaultdict(list)
    for r in staged.select("eleccion_id", "distrito_id", "seccion_id", "seccion_nombre").distinct().collect():
        names[r["distrito_id"], r["seccion_id"]].append(title(r["seccion_nombre"]))
    got = {(r["distrito_id"], r["seccion_id"]): r["seccion_nombre"] for r in dimensions.section_dimension(spark, root).collect()}
    assert got == {k: usual(v) for k, v in names.items() if None not in k}
    names = defaultdict(list)
    for r in staged.select("eleccion_id", *CIRCUIT, "mesa_id", "circuito_nombre").distinct().collect():
        names[tuple(r[:4])].append(title(r["circuito_nombre"]))
    got = {tuple(r[:4]): r["circuito_nombre"] for r in dimensions.circuit_dimension(spark, root).collect()}
    assert got == {k: usual(v) for k, v in names.items() if None not in k}


def test_a_repeated_call_leaves_earlier_results_readable(spark):
    first = dimensions.election_dimension(spark, data_dir("odd"))
    n = first.count()
    dimensions.election_dimension(spark, data_dir("sf0.001")).count()
    assert first.count() == n


def test_logit_recovers_its_coefficients(spark):
    units = spark.createDataFrame([(1 / (1 + math.exp(1 - 4 * x / 50)), x / 50) for x in range(51)], "y double, x double")
    got = {r["term"]: r for r in census.fit_logit(units, "y", ["x"]).collect()}
    assert got["intercept"]["estimate"] == pytest.approx(-1, abs=1e-6) and got["x"]["estimate"] == pytest.approx(4, abs=1e-6)
    information = [sum(w * x**k for x, w in ((r["x"], r["y"] * (1 - r["y"])) for r in units.collect())) for k in range(3)]
    variance = information[0] / (information[0] * information[2] - information[1] ** 2)
    assert got["x"]["std_error"] == pytest.approx(math.sqrt(variance), rel=1e-4)


def test_the_schema_job_writes_tables_with_unique_keys(spark, root, tmp_path):
    got = {r["tabla"]: r for r in dimensions.decompose_results(spark, root, str(tmp_path)).collect()}
    assert len(got) == 9 and all(r["keys_unique"] for r in got.values())
    for name, r in got.items():
        assert spark.read.parquet(str(tmp_path / name)).count() == r["filas"]
