"""Token ids of a corpus in a compact binary table, in document order.

Writing sorts the documents by id into shards.  A shard's ids are cut into
blocks of a fixed size; each block is transposed into its four byte planes,
so that the nearly constant high bytes lie together, and every plane is
compressed with zstandard.  Two tables make up a store:

- ``blocks``: shard, block, n_ids, planes, and for each document with ids in
  the block its id, the number of those ids and whether it ends there;
- ``index``: shard, block, start (ids of the corpus before the block), n_ids
  and the first and last document, to find a position without reading blocks.

Both are Parquet, so a lost executor's files are never half visible and any
store that Spark can write to will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.llm.store import new_folder, table
from urna.llm.tokens import END_ID, default_tokenizer, encoder

BLOCK_IDS = 1 << 16
_AT_ONCE = 256
_BLOCKS = "shard int, block int, n_ids int, planes array<binary>, docs array<struct<doc_id:bigint, n:int, ends:boolean>>"
_DOCUMENTS = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids binary"


def to_planes(ids: bytes, level: int = 3) -> list[bytes]:
    """Byte planes of little-endian 32-bit ids, least significant first, each compressed."""
    import zstandard

    packer = zstandard.ZstdCompressor(level=level)
    return [packer.compress(p.tobytes()) for p in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> bytes:
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


def _block_writer(tokenizer: str, block_ids: int):
    size = 4 * block_ids
    end = END_ID.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        encode = encoder(tokenizer).encode_batch
        waiting, docs, number = bytearray(), [], 0

        def row(raw: bytes) -> pa.RecordBatch:
            one = {"shard": shard, "block": number, "n_ids": len(raw) // 4, "planes": to_planes(raw), "docs": list(docs)}
            return pa.RecordBatch.from_pylist([one], schema=_arrow_blocks())

        for batch in batches:
            for i in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(i, _AT_ONCE)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids = memoryview(ids + end)
                    while len(waiting) + len(ids) >= size:
                        now, ids = ids[: size - len(waiting)], ids[size - len(waiting) :]
                        waiting += now
                        if len(now):
                            docs.append({"doc_id": doc_id, "n": len(now) // 4, "ends": not len(ids)})
                        yield row(bytes(waiting))
                        waiting, docs, number = bytearray(), [], number + 1
                    if len(ids):
                        waiting += ids
                        docs.append({"doc_id": doc_id, "n": len(ids) // 4, "ends": True})
        if waiting:
            yield row(bytes(waiting))

    return write


def _arrow_blocks() -> pa.Schema:
    doc = pa.struct([("doc_id", pa.int64()), ("n", pa.int32()), ("ends", pa.bool_())])
    return pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())), ("docs", pa.list_(doc))]
    )


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS
) -> str:
    """Encode every text and store the ids under ``path`` in ascending id order.

    A null or empty text has only the end id.  Rows that share an id lie side
    by side in text order, and a null id comes first.  Other columns are not
    read.  An empty table gives an empty store.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(_block_writer(tokenizer or default_tokenizer(), block_ids), _BLOCKS)
    blocks.write.parquet(os.path.join(path, "blocks"))
    stored = docs.sparkSession.read.schema(_BLOCKS).parquet(os.path.join(path, "blocks"))
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    # One row a shard: few enough for a single ordered pass.
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("shard_start"))
    in_shard = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    entries = stored.select(
        "shard", "block", "n_ids", F.col("docs")[0]["doc_id"].alias("first_doc"), F.element_at("docs", -1)["doc_id"].alias("last_doc")
    ).withColumn("in_shard", in_shard)
    entries.join(before, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_ids", "first_doc", "last_doc"
    ).write.parquet(os.path.join(path, "index"))
    return path


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, start, begun = None, 0, bytearray()
    names = ["doc_id", "shard", "shard_start", "n_tokens", "ids"]
    for batch in batches:
        for i in range(batch.num_rows):
            block = {name: batch.column(name)[i].as_py() for name in ("shard", "planes", "docs")}
            if block["shard"] != shard:
                shard, start, begun = block["shard"], 0, bytearray()
            raw, at, rows = memoryview(from_planes(block["planes"])), 0, []
            for doc in block["docs"]:
                begun += raw[at : at + 4 * doc["n"]]
                at += 4 * doc["n"]
                if doc["ends"]:
                    n = len(begun) // 4
                    rows.append((doc["doc_id"], shard, start, n, bytes(begun)))
                    start, begun = start + n, bytearray()
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the corpus), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit ids with the end id last.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(os.path.join(path, "blocks")).select("shard", "block", "planes", "docs")
    docs = blocks.repartition("shard").sortWithinPartitions("shard", "block").mapInArrow(_read_shards, _DOCUMENTS)
    starts = spark.read.parquet(os.path.join(path, "index")).where("block = 0").select("shard", F.col("start").alias("before"))
    return docs.join(starts, "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of all documents, read them back and give each document's place, length and checksum."""
    path = write_token_store(table(spark, folder, "documents"), new_folder(spark, "tokens"))
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
