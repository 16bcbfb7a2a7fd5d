"""Exact duplicates against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest and matched with the index by a sort-merge anti-join that
reads the index in place; only the digests left over are appended.  A known
text that comes again with a larger id is appended once more, and readers take
the largest id of each digest, so the order of batches does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm.store import new_folder, stored, table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the SHA-256 of each whole text with A-Z in lower case; null counts as empty."""
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), _UPPER, _LOWER)
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))


class DigestIndex:
    """Digests seen so far and, for each, the document that stays."""

    def __init__(self, spark: SparkSession, path: str, name: str, buckets: int | None = None):
        """Open the index at ``path``, or start one; ``name`` is its table's name in this session.

        An index keeps the number of buckets that it was started with, so pass
        the same number again.  A new one takes the session's number of shuffle
        partitions, which is sized for the data at hand.
        """
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.path, self.name, self.buckets = spark, path, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (keep_id BIGINT, text_sha256 STRING) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        """text_sha256 and keep_id: each digest once, with the largest id that it came with."""
        return self.spark.table(self.name).groupBy("text_sha256").agg(F.max("keep_id").alias("keep_id"))

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks or has with smaller ids only; of equal ones in the batch the largest doc_id stays.

        A batch that was added before changes nothing, so a stopped run may be repeated.
        """
        new = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"))
        known = self.spark.table(self.name).select(F.col("text_sha256").alias("_known"), F.col("keep_id").alias("_id")).hint("merge")
        settled = (F.col("text_sha256") == F.col("_known")) & (F.col("keep_id").isNull() | F.coalesce(F.col("_id") >= F.col("keep_id"), F.lit(False)))
        unseen = new.join(known, settled, "left_anti").select("keep_id", "text_sha256")
        (
            unseen.repartition(self.buckets, "text_sha256")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "text_sha256")
            .sortBy("text_sha256")
            .saveAsTable(self.name)
        )


def duplicates(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A document with a null id is compared by its text like any other and is
    kept only if no document with an id has its text.  Repeated ids are judged row by row.
    """
    sizes = digests.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
    groups = sizes.join(index.rows(), "text_sha256")
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with equal texts, and which one stays.

    The documents arrive in two batches, smaller ids first, so the second is
    deduplicated against what the index holds from the first.
    """
    digests = stored(text_digests(table(spark, folder, "documents")), "digests")
    path = new_folder(spark, "digest-index")
    index = DigestIndex(spark, path, "digests_" + path.rsplit("-", 1)[1])
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = F.lit(None if low is None else (low + high) // 2).cast("bigint")
    later = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    index.add(digests.where(~later))
    index.add(digests.where(later))
    return duplicates(digests, index)
