"""Delivered CSV files, two-line headers, and stored results that follow their input."""

import csv
import gzip

from pyspark.sql import functions as F

from table_folder import data_dir
from urna.plans.electorate import electorate_rollup_export, electorate_rollups_materialized, turnout
from urna.plans.results import Results
from urna.sources.csv import read_results_csv, read_table_csv, read_two_header_csv, write_two_header_csv
from urna.sources.sinks import write_table_csv

ODD_TEXTS = ["a,b", 'say "x"', '"', '""', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", " outer  ", "é", "007", "2.0", "#x", "'", None]


def test_files_with_windows_line_ends_and_without_file_names(spark, tmp_path):
    (tmp_path / "a.CSV").write_bytes("﻿A,b\r\n1,x\r\n2,y\r\n".encode())
    (tmp_path / "b.csv").write_bytes(b"b\nz")
    (tmp_path / "empty.csv").write_bytes(b"")
    got = read_results_csv(spark, str(tmp_path), multiline=False).select("a", "b", "archivo").collect()
    assert sorted(map(tuple, got), key=repr) == [("1", "x", "a.CSV"), ("2", "y", "a.CSV"), (None, "z", "b.csv")]


def test_gzipped_files_are_part_of_a_delivery(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a,b\n1,x\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'b,a\n"two\nlines",2\n'))
    got = read_results_csv(spark, str(tmp_path)).select("a", "b", "archivo").collect()
    assert sorted(map(tuple, got)) == [("1", "x", "a.csv"), ("2", "two\nlines", "b.csv")]


def test_written_tables_read_back_with_quotes(spark, tmp_path):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS) if t and "\n" not in t], "i int, t string")
    path = write_table_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_table_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_two_header_lines_in_every_file(spark, tmp_path):
    df = spark.createDataFrame([(i, f"0{i}", None if i == 3 else i * i) for i in range(40)], "k int, code string, n bigint").repartition(3)
    path, header = str(tmp_path / "out"), [("k", ""), ("code", ""), ("n", "sum")]
    for _ in range(2):  # writing again replaces the files
        write_two_header_csv(df, path, header)
        got = read_two_header_csv(spark, path, "k int, code string, n_sum bigint, absent int").collect()
        assert sorted(map(tuple, got)) == sorted((*r, None) for r in df.collect())
    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) == 3 and all(f.read_text().splitlines()[:2] == ["k,code,n", ",,sum"] for f in files)


def test_exported_rollups_equal_the_stored_ones(spark, tmp_path):
    root = data_dir("odd")
    stored = electorate_rollups_materialized(spark, root).where("level <> 'national'")
    got = electorate_rollup_export(spark, root, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
    first = next((tmp_path / "circuit").glob("part-*")).read_text().splitlines()[:2]
    assert first == ["eleccion_id,distrito_id,seccion_id,circuito_id,mesa_electores,mesa_electores", ",,,,sum,size"]


def test_a_new_delivery_makes_stored_results_stale(spark, tmp_path):
    raw = Results(spark, data_dir("sf0.001")).raw
    table = str(tmp_path / "poll_results.parquet")
    raw.where("anio < 2015").write.parquet(table)
    root, store = str(tmp_path), str(tmp_path / "rollups")
    jobs = [lambda: turnout(spark, root), lambda: electorate_rollups_materialized(spark, root, store), lambda: Results(spark, root).votes_of((2015, "GENERAL", "PROVISORIO", "NORMAL"))]
    before = [job().count() for job in jobs]
    assert before[2] == 0 and before == [job().count() for job in jobs]
    raw.where(F.col("anio") >= 2015).write.mode("append").parquet(table)
    after = [job().count() for job in jobs]
    assert all(a > b for a, b in zip(after, before))
    assert after[0] == turnout(spark, data_dir("sf0.001")).count()
