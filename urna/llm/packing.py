"""Packing documents into training sequences of a fixed length.

Best-fit decreasing needs only the number of pieces of each length, at most
as many numbers as a sequence has tokens.  The plan is made from those counts;
each piece then takes the planned slot of its rank among the pieces of its
length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.llm.store import stored, table
from urna.llm.tokens import END_ID, default_tokenizer, encoder

CAPACITY = 1024
_AT_ONCE = 256
_SLOTS = "length int, first_rank bigint, last_rank bigint, first_sequence bigint, copies int, first_offset int"


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    A slot (length, first_rank, last_rank, first_sequence, copies, first_offset)
    places that range of ranks: ``copies`` pieces side by side in each
    sequence, from ``first_offset`` on, sequence after sequence.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges of sequences
    rooms: list[int] = []
    sequences = 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                put(capacity, sequences, n)
                sequences += n
                at = len(rooms) - 1
            room = rooms[at]
            first, n = free[room].pop()
            if not free[room]:
                del free[room]
                rooms.pop(at)
            copies = min(room // length, left)
            used = min(n, left // copies)
            slots.append((length, rank, rank + used * copies, first, copies, capacity - room))
            put(room - copies * length, first, used)
            put(room, first + used, n - used)
            rank += used * copies
            left -= used * copies
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` must read the same each time, as a stored table does.  Pieces of
    one length are interchangeable: ranks go by doc_id and piece within evenly
    filled parts of each length, so that a very common length is ranked by many tasks.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    counts = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = counts.select(
        "length", "_part", (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before")
    )
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("_in_part", in_part).join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_in_part"))
    slots = spark.createDataFrame(plan_slots(histogram, capacity), _SLOTS).withColumnRenamed("length", "_length")
    place = F.col("_rank") - F.col("first_rank")
    # The slots depend on the capacity alone, so they always fit in a broadcast.
    placed = ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("last_rank")),
    )
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(place / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("copies") * F.col("length")).cast("bigint").alias("offset"),
    )


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, keep_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, end it with the end id and cut it into pieces of at most ``capacity`` ids.

    A document that is too long gives full pieces after a first one that holds
    the rest.  A null or empty text gives one piece with the end id.  Repeated
    rows are packed as often as they occur; other columns are not read.
    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, ids.
    """
    path = tokenizer or default_tokenizer()
    end = END_ID.to_bytes(4, "little")
    schema = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint" + ", ids binary" * keep_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()] + [pa.binary()] * keep_ids
    names = [part.split()[0] for part in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode_batch
        for batch in batches:
            for i in range(0, batch.num_rows, _AT_ONCE):
                part, rows = batch.slice(i, _AT_ONCE), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    stops = range((n - 1) % capacity + 1, n + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - capacity) if piece else 0
                        own = ids[4 * start : 4 * stop]
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own)[: len(types)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all documents lies in training sequences of 1024 tokens."""
    pieces = stored(token_pieces(table(spark, folder, "documents"), keep_ids=False), "pieces")
    return pack(pieces).select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "sequence_id", "offset")
