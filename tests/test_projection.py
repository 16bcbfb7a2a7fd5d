"""Copied tables, projected counts, sex shares and label suggestions against plain versions over the same rows."""

import re
import unicodedata
from collections import defaultdict

import pytest

from table_folder import data_dir
from urna.plans.blocs import bloc_classes, bloc_label_suggestions
from urna.plans.census import census_departments, census_sex_shares
from urna.plans.projection import projected_rows
from urna.plans.results import Results

FACT = "eleccion_id int, cargo_id int, distrito_id int, seccion_id int, circuito_id string, mesa_id bigint, agrupacion_id string, lista_numero string, votos_tipo string, votos_cantidad bigint"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def res(request, spark):
    return Results(spark, data_dir(request.param))


def copies(rows):
    results = defaultdict(set)
    for r in rows:
        if r["votos_cantidad"] > 0:
            table = (r["eleccion_id"], r["cargo_id"], r["distrito_id"], r["seccion_id"], r["circuito_id"], r["mesa_id"])
            results[table].add((r["agrupacion_id"], r["lista_numero"], r["votos_tipo"], r["votos_cantidad"]))
    same = defaultdict(list)
    for table, result in results.items():
        same[table[:3], frozenset(result)].append(table)
    return {
        t: (len(tables) - 1, *min(tables)[3:], sum(x[2] == "POSITIVO" for x in result), sum(x[3] for x in result))
        for (_, result), tables in same.items()
        for t in tables
        if len(tables) > 1
    }


def projected(fact, roster):
    place = lambda r: (r["distrito_id"], r["seccion_id"], r["circuito_id"], r["mesa_id"])
    electors = {place(r): r["mesa_electores"] or 0 for r in roster}
    votes = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for r in fact:
        if place(r) in electors:
            votes[r["cargo_id"], r["distrito_id"]][place(r)][r["agrupacion_id"]] += r["votos_cantidad"]
    out = {}
    for (office, province), counted in votes.items():
        tables = [t for t in electors if t[0] == province]
        rated = [t for t in counted if electors[t] > 0]
        areas = [defaultdict(list) for _ in range(4)]
        for t in rated:
            for depth in (1, 2, 3):
                areas[depth][t[:depth]].append(t)
        for party in {p for v in counted.values() for p in v}:
            votes_here = sum(v.get(party, 0) for v in counted.values())
            estimate = 0.0
            for t in tables:
                near = next((areas[d][t[:d]] for d in (3, 2, 1) if t[:d] in areas[d]), None)
                if t not in counted and electors[t] > 0 and near:
                    estimate += electors[t] * sum(counted[x].get(party, 0) for x in near) / sum(electors[x] for x in near)
            out[office, province, party] = (votes_here, pytest.approx(votes_here + estimate), len(tables), len(counted))
    return out


def test_projection_equals_estimating_each_missing_table(spark):
    # Made-up roster of two provinces; votes are missing for a table, a circuit and a section.
    roster = [(p, s, f"00000{c}", 100 * s + 10 * c + m, 100 + 7 * m + c) for p in (1, 2) for s in (1, 2, 3) for c in (1, 2) for m in range(4)]
    roster[3], roster[5] = (*roster[3][:4], None), (*roster[5][:4], 0)
    gone = lambda p, s, c, m: p == 1 and (m == 112 or s == 2 or (s == 3 and c == "000001"))
    fact = [(0, o, p, s, c, m, a, None, "POSITIVO", (m * o) % 50 + k) for p, s, c, m, _ in roster for o in (1, 2) for k, a in enumerate("ABC") if not gone(p, s, c, m)]
    fact += [(0, 1, 1, 9, "000001", 999, "A", None, "POSITIVO", 1000)]
    fact = spark.createDataFrame(fact, FACT)
    tables = spark.createDataFrame(roster, "distrito_id int, seccion_id int, circuito_id string, mesa_id bigint, mesa_electores bigint")
    got = {tuple(r[:3]): tuple(r[3:]) for r in projected_rows(fact, tables).collect()}
    assert got == projected(fact.collect(), tables.collect())
    assert got[1, 2, "A"][0] == got[1, 2, "A"][1] and got[1, 1, "A"][0] < got[1, 1, "A"][1]


def test_projection_of_a_delivered_election(res):
    election = res.fact.where("votos_tipo = 'POSITIVO'").agg({"eleccion_id": "max"}).first()[0]
    fact = res.fact.where(f"eleccion_id = {election} AND mesa_id % 3 > 0")
    roster = res.roster.where(f"eleccion_id = {election}")
    got = {tuple(r[:3]): tuple(r[3:]) for r in projected_rows(fact, roster).collect()}
    assert got and got == projected(fact.collect(), roster.collect())


def test_sex_shares_put_each_section_in_its_department(spark, res):
    departments = {(r["distrito_id"], r["seccion_id"], r["in1_dpto"]) for r in res.table("seccion_dpto").collect()}
    electors = defaultdict(list)
    for r in res.roster.collect():
        for p, s, d in departments:
            if (p, s) == (r["distrito_id"], r["seccion_id"]):
                electors[r["eleccion_id"], d].append(r["mesa_electores"])
    census = {r["in1_dpto"]: r for r in census_departments(res).collect()}
    expected = {}
    for (e, d), given in electors.items():
        if d in census:
            c, known = census[d], [x for x in given if x is not None]
            n = sum(known) if known else None
            shares = [x / c["total"] if x is not None and c["total"] else None for x in (c["varon"], c["mujer"], n)]
            expected[e, d] = (c["NOMDPTO"], c["varon"], c["mujer"], c["total"], shares[0], shares[1], n, shares[2])
    got = {tuple(r[:2]): tuple(r[2:]) for r in census_sex_shares(res.spark, res.root).collect()}
    assert got and got == expected


def test_suggested_labels_share_most_words(res):
    def words(name):
        plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        return set(re.findall(r"[^\W_]+", plain))

    labels = [r for r in res.table("bloc_labels").collect() if r["agrupacion_nombre"] is not None and (r["fuerza"] or "").strip()]
    labelled = {r["agrupacion_nombre"] for r in labels}
    votes = defaultdict(int)
    for r in res.fact.where("votos_tipo = 'POSITIVO'").collect():
        votes[r["eleccion_id"], r["distrito_id"], r["agrupacion_id"]] += r["votos_cantidad"]
    names = defaultdict(int)
    for r in bloc_classes(res).select("eleccion_id", "distrito_id", "agrupacion_id", "agrupacion_nombre").distinct().collect():
        if r["agrupacion_id"] != "000000" and r["agrupacion_nombre"] is not None and r["agrupacion_nombre"] not in labelled:
            names[r["agrupacion_nombre"]] += votes[tuple(r[:3])]
    expected = {}
    for name, n in names.items():
        likeness = lambda r: len(words(name) & words(r["agrupacion_nombre"])) / max(1, len(words(name) | words(r["agrupacion_nombre"])))
        order = lambda r: (-likeness(r), -(r["votos_cantidad"] if r["votos_cantidad"] is not None else -1), r["agrupacion_nombre"], r["fuerza"])
        best = min(labels, key=order)
        expected[name] = (n, best["agrupacion_nombre"], best["fuerza"], likeness(best)) if likeness(best) else (n, None, None, 0)
    got = {r[0]: tuple(r[1:]) for r in bloc_label_suggestions(res.spark, res.root).collect()}
    assert got and got == expected
