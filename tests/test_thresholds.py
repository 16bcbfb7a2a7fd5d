"""Jobs with national-scale default thresholds, run with small thresholds and checked by brute force."""

import os

import duckdb
from pyspark.sql import functions as F

from urna.plans import blocs, electorate

from table_folder import data_dir


def _duck(root):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def test_main_contests_with_small_threshold(spark):
    root = data_dir("sf0.001")
    got = sorted(tuple(r) for r in blocs.main_contests(spark, root, min_positive=1000).collect())
    want = sorted(_duck(root).execute(blocs.MAIN_CONTESTS_SQL.replace("15900000", "1000")).fetchall())
    assert got and got == want


def test_votes_with_electorate_rows_and_electors(spark):
    root = data_dir("odd")
    contests = {(r[0], r[1]) for r in blocs.main_contests(spark, root, min_positive=1000).collect()}
    got = electorate.votes_with_electorate(spark, root, min_positive=1000)
    piv = electorate.vote_type_pivot(spark, root)
    want_keys = {
        tuple(r) for r in piv.select("eleccion_id", "cargo_id", "distrito_id", "seccion_id", "circuito_id").collect()
        if (r[0], r[1]) in contests
    }
    rows = got.collect()
    assert {tuple(r[:5]) for r in rows} == want_keys
    circ = electorate.electorate_totals(spark, root).where(F.col("level") == "circuit")
    elect = {(r["eleccion_id"], r["distrito_id"], r["seccion_id"], r["circuito_id"]): r["electores"] for r in circ.collect()}
    for r in rows:
        assert r["ELECTORES"] == elect.get((r["eleccion_id"], r["distrito_id"], r["seccion_id"], r["circuito_id"]))


def test_zero_vote_circuits_by_brute_force(spark):
    root = data_dir("odd")
    t = electorate.turnout(spark, root).where(F.col("positivos") == 0).collect()
    sums = {}
    for r in t:
        k = (r["distrito_id"], r["seccion_id"], r["circuito_id"])
        sums[k] = sums.get(k, 0) + (r["electores"] or 0)
    for bound in [0, 100]:
        want = {
            (r["eleccion_id"], r["cargo_id"], r["distrito_id"], r["seccion_id"], r["circuito_id"])
            for r in t if sums[(r["distrito_id"], r["seccion_id"], r["circuito_id"])] > bound
        }
        got = electorate.zero_vote_circuits(spark, root, min_electors=bound).collect()
        assert {tuple(r[:5]) for r in got} == want


def test_major_contests_bloc_lists(spark):
    root = data_dir("sf0.001")
    rows = blocs.major_contests(spark, root, min_votes=1000).collect()
    assert rows
    for r in rows:
        assert r["blocs"] == sorted(set(r["blocs"])) and r["n_blocs"] == len(r["blocs"]) and r["votos"] > 1000
