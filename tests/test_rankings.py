"""Electorate ratios and party rankings against pandas versions built from tested tables."""

import statistics

from urna.plans import blocs, dimensions, electorate

from table_folder import data_dir


def test_electorate_vs_median_by_brute_force(spark):
    root = data_dir("odd")
    roster = dimensions.table_roster(spark, root).toPandas()
    circ = ["distrito_id", "seccion_id", "circuito_id"]
    sums = {}
    for r in roster.itertuples(index=False):
        k = (r.eleccion_id, r.distrito_id, r.seccion_id, r.circuito_id)
        e = None if r.mesa_electores != r.mesa_electores or r.mesa_electores is None else int(r.mesa_electores)
        prev = sums.get(k)
        sums[k] = prev if e is None else (e if prev is None else prev + e)
    per_circuit = {}
    for (el, *c), v in sums.items():
        if v is not None:
            per_circuit.setdefault(tuple(c), []).append(v)
    got = {tuple(r[c] for c in ["eleccion_id", *circ]): r for r in electorate.electorate_vs_median(spark, root).collect()}
    assert set(got) == set(sums)
    for k, v in sums.items():
        vals = per_circuit.get(k[1:])
        med = statistics.median(vals) if vals else None
        row = got[k]
        assert row["electores"] == v
        assert (row["mediana"] is None) == (med is None)
        if med is not None:
            assert abs(row["mediana"] - med) < 1e-9
        if v is None or not med:
            assert row["ratio"] is None
        else:
            assert abs(row["ratio"] - v / med) <= 0.005 + 1e-9


def _rankings_by_brute_force(fact_rows):
    votes = {}
    for r in fact_rows:
        if r["votos_tipo"] == "POSITIVO" and r["votos_cantidad"] is not None:
            k = (r["eleccion_id"], r["cargo_id"], r["distrito_id"], r["agrupacion_id"])
            votes[k] = votes.get(k, 0) + r["votos_cantidad"]
    rank = {}
    for k, v in votes.items():
        rivals = [w for j, w in votes.items() if j[:3] == k[:3]]
        rank[k] = 1 + sum(w > v for w in rivals)
    held = {k[:3] for k in votes}
    out = set()
    for (e, c, d, p), v in votes.items():
        earlier = [x for (x, cc, dd) in held if cc == c and dd == d and x < e]
        pe = max(earlier) if earlier else None
        pr = rank.get((pe, c, d, p)) if pe is not None else None
        out.add((e, c, d, p, v, rank[(e, c, d, p)], pe, pr, None if pr is None else pr - rank[(e, c, d, p)]))
    return out


def test_party_rankings_by_brute_force(spark):
    from urna.plans.results import Results

    for sf in ("odd", "sf0.001"):
        root = data_dir(sf)
        fact = Results(spark, root).fact.select(
            "eleccion_id", "cargo_id", "distrito_id", "agrupacion_id", "votos_tipo", "votos_cantidad"
        )
        expected = _rankings_by_brute_force(fact.collect())
        got = blocs.party_rankings(spark, root)
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == expected
        assert any(r[-1] is not None for r in rows)
