"""Delivered CSV files and small JSON recode files.

Result deliveries are folders of CSV files whose headers drift: case and order
differ and some files lack columns.  ``read_results_csv`` lets tasks find each
file's header, runs one scan for each distinct header and aligns the scans by
lower-cased column name.  Rollup files have two header lines, which
``write_two_header_csv`` puts in every file and ``read_two_header_csv`` merges.

A quote inside a quoted field is doubled, and all other characters stand for
themselves, so text with commas, quotes, backslashes, line breaks and outer
spaces comes back as it was.  Only empty text comes back as null.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How fields are quoted, for reading and writing.
DIALECT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "", "nullValue": ""}


def _headers(spark: SparkSession, paths: str | list[str], encoding: str) -> dict[str, list[str]]:
    """The files with each header line, found by tasks: one short row a file comes back."""
    lines = (
        spark.read.option("lineSep", "\n")
        .option("encoding", encoding)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.[cC][sS][vV]{,.gz}")
        .text(paths)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
        .where("start = 0")
        .withColumn("line", F.monotonically_increasing_id())
    )
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found: dict[str, list[str]] = {}
    for row in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect():
        found[row["header"]] = sorted(row["files"])
    return found


def read_results_csv(spark: SparkSession, paths: str | list[str], sep: str = ",", encoding: str = "UTF-8", multiline: bool = True) -> DataFrame:
    """All CSV files under ``paths``, gzipped ones too, as text columns with lower-cased names, aligned by name.

    Columns that a file lacks are null.  ``archivo`` is the file's name, without ``.gz``, where
    the files have no such column.  With ``multiline``, text may hold line breaks and a file is
    read by one task; without it, large files are split.
    """
    frames = []
    for header, files in sorted(_headers(spark, paths, encoding).items()):
        names = [c.strip().lower() for c in next(csv.reader([header.lstrip("\ufeff").rstrip("\r")], delimiter=sep), [])]
        if not names:
            continue
        reader = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).options(**DIALECT)
        reader = reader.options(header=True, sep=sep, encoding=encoding, multiLine=multiline, lineSep="\r\n" if header.endswith("\r") else "\n")
        df = reader.csv(files)
        if "archivo" not in names:
            df = df.withColumn("archivo", F.regexp_replace("_metadata.file_name", r"\.gz$", ""))
        frames.append(df)
    if not frames:
        raise FileNotFoundError(f"no CSV files under {paths}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast to ``schema``, by name; columns that ``df`` lacks are null."""
    have = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def _led_by(lines: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["value"])
        yield from batches

    return lead


def write_two_header_csv(df: DataFrame, path: str, header: Sequence[tuple[str, str]]) -> str:
    """Replace ``path`` with CSV files of ``df`` that each begin with two header lines.

    ``header`` has the upper and lower name of each column.  Each task writes one file.
    """
    lines = [",".join(f'"{n.replace(chr(34), chr(34) * 2)}"' if set(n) & set(',"\n') else n for n in level) for level in zip(*header)]
    rows = df.select(F.to_csv(F.struct(*[df[c] for c in df.columns]), {k: str(v) for k, v in DIALECT.items()}).alias("value"))
    rows.mapInArrow(_led_by(lines), "value string").write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    return path


def read_two_header_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of files with two header lines, each column named ``upper_lower``, or ``upper`` where the lower line is blank.

    ``schema`` gives the type of the columns to return, by these names.
    """
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    text = spark.read.text(path).where("_metadata.file_block_start = 0")
    upper, lower = (next(csv.reader([row["value"]])) for row in text.head(2))
    names = [f"{u}_{v}" if v else u for u, v in zip(upper, lower)]
    rows = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).options(**DIALECT, header=True).csv(path)
    second = F.lit(True)
    for name, value in zip(names, lower):
        second &= F.col(name).eqNullSafe(F.lit(value or None))
    return typed(rows.where(~second), schema)


def read_value_map(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """A JSON object file of text to text as a two-column recode table."""
    text = spark.read.text(path, wholetext=True)
    m = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()))
    return text.select(F.explode(m).alias(key, value))


def read_table_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str,
    columns: Sequence[str] | None = None,
    encoding: str = "UTF-8",
    sep: str = ",",
) -> DataFrame:
    """Typed scan of CSV files with a header (a file, list or glob), optionally Latin-1, with a column subset."""
    df = (
        spark.read.schema(schema)
        .options(**DIALECT, header=True, encoding=encoding, sep=sep)
        .csv([paths] if isinstance(paths, str) else list(paths))
    )
    return df.select(*columns) if columns else df
