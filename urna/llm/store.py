"""Intermediate tables in the folder that all machines of a cluster share.

A job that needs a result more than once writes it as a table instead of
keeping it on executors: the table survives lost executors, and Spark's
commit protocol keeps the output of exactly one attempt of each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from urna.session import output_path, run_token


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return output_path(spark, "llm", f"{name}-{run_token()}")


#: The tables written in each open ``intermediate_tables`` block, innermost last.
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def stored(df: DataFrame, name: str, result: bool = False) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    Within ``intermediate_tables`` the table goes when the block ends; a ``result`` outlives the block.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    for tables in _written.get()[: -1 if result else None][-1:]:
        tables.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that were ``stored`` within this block when it ends."""
    tables: list[str] = []
    token = _written.set((*_written.get(), tables))
    try:
        yield
    finally:
        _written.reset(token)
        for path in tables:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
