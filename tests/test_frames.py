"""General table operators on small made-up tables, checked against plain Python."""

import json
import random

import pytest
from pyspark.sql import functions as F

from urna.operators import frames
from urna.sources.csv import read_results_csv, read_value_map


def test_recodes(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    m = {"a": "x"}
    assert [r[0] for r in frames.recode_strict(df, "v", m).collect()] == ["x", None, None]
    assert [r[0] for r in frames.recode_lenient(df, "v", m).collect()] == ["x", "b", None]


def test_surrogate_key_is_dense_and_sorted(spark):
    rnd = random.Random(1)
    rows = [(rnd.randint(0, 40), rnd.choice("abc")) for _ in range(500)] + [(None, "a")]
    df = spark.createDataFrame(rows, "k int, s string")
    got = {(r["k"], r["s"]): r["id"] for r in frames.surrogate_key(df, ["k", "s"], "id").collect()}
    keys = sorted({r for r in rows if r[0] is not None})
    assert {k: got[k] for k in keys} == {k: i for i, k in enumerate(keys)}
    assert got[(None, "a")] is None


def test_running_percent_matches_python(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.randint(0, 100)) for i in range(300)]
    df = spark.createDataFrame(rows, "i int, v long")
    got = {r["i"]: r["cum_pct"] for r in frames.running_percent(df, [F.col("i")], "v").collect()}
    total, run = sum(v for _, v in rows), 0
    for i, v in rows:
        run += v
        assert abs(got[i] - 100.0 * run / total) < 1e-9


def test_filter_above_quantile_matches_interpolation(spark):
    vals = [5.0, 1.0, 9.0, 3.0, 3.0, 7.0, 2.0, 8.0, 6.0, 4.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    xs = sorted(v for v in vals if v is not None)
    for q in [0.5, 0.7]:
        h = q * (len(xs) - 1)
        lo = int(h)
        cut = xs[lo] + (h - lo) * (xs[min(lo + 1, len(xs) - 1)] - xs[lo])
        got = sorted(r[0] for r in frames.filter_above_quantile(df, "v", q).collect())
        assert got == [x for x in xs if x > cut]


def test_top_k_and_pareto(spark):
    rows = [("g", "a", 50), ("g", "b", 30), ("g", "c", 15), ("g", "d", 5), ("h", "e", 100)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    top = {(r["g"], r["k"]) for r in frames.top_k_per_group(df, ["g"], "v", 2, ["k"]).collect()}
    assert top == {("g", "a"), ("g", "b"), ("h", "e")}
    cut = sorted((r["g"], r["k"]) for r in frames.pareto_cut(df, ["g"], "v", 0.9, ["k"]).collect())
    # 50 and 80 stay within 90 of 100; the row reaching 95 crosses and is left out; a single 100% row is excluded too.
    assert cut == [("g", "a"), ("g", "b")]


def test_vote_share_lump_and_ratio(spark):
    rows = [("x", "a", 3), ("x", "b", 1), ("y", "a", 0), ("y", "b", 0)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    sh = {(r["g"], r["k"]): r["share"] for r in frames.vote_share(df, ["g"], "v").collect()}
    assert sh == {("x", "a"): 0.75, ("x", "b"): 0.25, ("y", "a"): None, ("y", "b"): None}
    lumped = frames.lump_rest(df.withColumn("name", F.upper("k")), ["g"], ["k"], "name", "v", n=1)
    assert {(r["g"], r["k"], r["name"]) for r in lumped.collect()} == {
        ("x", "a", "A"), ("x", "b", "Resto"), ("y", "a", "A"), ("y", "b", "Resto")}
    med = frames.ratio_to_median(spark.createDataFrame([("p", 1), ("p", 3), ("p", 4)], "g string, v long"), ["g"], "v")
    assert sorted(r["ratio"] for r in med.collect()) == [0.33, 1.0, 1.33]


def test_pivots_and_reduce_across(spark):
    rows = [(1, "POSITIVO", 5), (1, "NULO", 1), (1, "POSITIVO", 2), (2, "BLANCO", 4)]
    df = spark.createDataFrame(rows, "c int, t string, v long")
    p = {r["c"]: r.asDict() for r in frames.pivot_sum(df, ["c"], "t", "v").collect()}
    assert p[1]["POSITIVO"] == 7 and p[1]["BLANCO"] is None and p[2]["BLANCO"] == 4
    comp = frames.pivot_composite(df.withColumn("o", F.lit("PR")), ["c"], ["t", "o"], "v")
    assert "POSITIVO-PR" in comp.columns
    r = frames.reduce_across(spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double"),
                             ["a", "b", "c"], "mean", "m").collect()
    assert [x["m"] for x in r] == [2.0, None]


def test_patch_and_align(spark):
    roster = spark.createDataFrame([(7, 1), (7, 2), (8, 1)], "e int, t int")
    patched = frames.patch_partition(roster, "e", 7, 8)
    assert sorted(tuple(r) for r in patched.collect()) == [(7, 1), (7, 2), (8, 1), (8, 2)]
    votes = spark.createDataFrame([(8, 1, 10), (8, 3, 4), (7, 1, None)], "e int, t int, v long")
    out = sorted(tuple(r) for r in frames.align_to_roster(votes, patched, ["e", "t"], "e", 8, "v").select("e", "t", "v").collect())
    assert out == [(7, 1, 0), (8, 1, 10), (8, 2, None)]


def test_crosswalk(spark):
    votes = spark.createDataFrame([(1, "c1", 10), (1, "c2", 30), (1, "c3", 30), (2, "c4", 5)], "s int, c string, v long")
    bridge = spark.createDataFrame([("c1", "D1"), ("c2", "D2"), ("c3", "D1")], "c string, d string")
    cw = {r["s"]: r["d"] for r in frames.weighted_crosswalk(votes, bridge, ["c"], ["s"], "d", "v").collect()}
    assert cw == {1: "D1"}
    totals = spark.createDataFrame([(1, 100), (2, 7)], "s int, v long")
    cw_df = spark.createDataFrame([(1, "D1")], "s int, d string")
    moved = {r["d"]: r["v"] for r in frames.reaggregate_by_crosswalk(totals, cw_df, ["s"], "d", [], "v", "00000").collect()}
    assert moved == {"D1": 100, "00000": 7}


def test_read_results_csv_aligns_drifting_headers(spark, tmp_path):
    # Made-up delivery: two files whose headers differ in case and in one column.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "f1.csv").write_text("Distrito_Id,VOTOS_CANTIDAD\n02,5\n2.0,7\n")
    (tmp_path / "f2.csv").write_text("distrito_id,votos_cantidad,mesa_tipo\n3,1,NATIVOS\n")
    df = read_results_csv(spark, str(tmp_path))
    rows = sorted((r["distrito_id"], r["votos_cantidad"], r["mesa_tipo"], r["archivo"]) for r in df.collect())
    assert rows == [("02", "5", None, "f1.csv"), ("2.0", "7", None, "f1.csv"), ("3", "1", "NATIVOS", "f2.csv")]


def test_read_value_map(spark, tmp_path):
    p = tmp_path / "m.json"
    p.write_text(json.dumps({"EN BLANCO": "BLANCO", "nulo": "NULO"}, indent=2))
    got = {r["key"]: r["value"] for r in read_value_map(spark, str(p)).collect()}
    assert got == {"EN BLANCO": "BLANCO", "nulo": "NULO"}


def test_pivot_measures_transpose_top_keys_and_empty_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.0, 4.0), (1, "a", 4.0, 6.0), (1, "b", 1.0, 1.0)], "i int, k string, x double, y double")
    pm = frames.pivot_measures(df, ["i"], "k", ["x", "y"]).first().asDict()
    assert pm["a_x"] == 3.0 and pm["a_y"] == 5.0 and pm["b_x"] == 1.0
    summary = spark.createDataFrame([("PR", 10, 2), ("DN", 7, 1)], "tag string, votos long, listas long")
    t = {r["column"]: r.asDict() for r in frames.transpose_summary(summary, "tag").collect()}
    assert t["votos"]["PR"] == 10.0 and t["listas"]["DN"] == 1.0
    lists = spark.createDataFrame([("p", 5), ("q", 9), ("p", 5), ("r", 9), ("s", 1)], "k string, v long")
    assert [tuple(r) for r in frames.top_keys(lists, ["k"], "v", 3).collect()] == [("p", 10, 1), ("q", 9, 2), ("r", 9, 3)]
    wide = spark.createDataFrame([(1, None, "x"), (2, None, None)], "a int, b string, c string")
    assert frames.drop_empty_columns(wide).columns == ["a", "c"]


def test_read_table_csv_latin1_subset(spark, tmp_path):
    # Made-up Latin-1 file with an accented name.
    p = tmp_path / "t.csv"
    p.write_bytes("id,nombre,extra\n1,Córdoba,z\n".encode("latin-1"))
    from urna.sources.csv import read_table_csv

    rows = read_table_csv(spark, str(p), "id int, nombre string, extra string", ["id", "nombre"], encoding="ISO-8859-1").collect()
    assert [tuple(r) for r in rows] == [(1, "Córdoba")]
