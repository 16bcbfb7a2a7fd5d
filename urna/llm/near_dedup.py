"""Near-duplicate documents by Order MinHash.

A document is a sequence of runs of five words, each labelled with how often
it occurred before, so that no two labels are equal.  A sketch takes the two
smallest labels under one hash order and keeps them in the order of the text;
it agrees for two documents when both have the same content in the same order.

Documents that agree in one of ten sketches are candidates.  Two labelled
sequences are then aligned within the band that the required similarity
leaves: with m aligned of n1 and n2 runs, the similarity is m / (n1 + n2 - m).
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm.components import components
from urna.llm.store import intermediate_tables, stored, table
from urna.llm.words import hash_runs, hash_words, mix

RUN = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 a sketch agrees with probability 0.64, and one in ten with 0.99996.
SKETCHES = 10
_SEEDS = np.random.default_rng(88).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
#: In a crowd of texts that share much, sketches of twelve labels tell those apart that are not similar.  One
#: agrees with probability 0.07 at a similarity of 0.8, and one in forty with 0.94; at 0.6 it is one in 11.
LONG_SKETCH = 12
#: Texts with fewer runs than that have sketches of this many labels.
SHORT_TEXT_SKETCH = 4
_LONG_SEEDS = np.random.default_rng(89).integers(1, 1 << 63, 40, dtype=np.uint64) | np.uint64(1)
_ROUNDS = 2
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)
_AT_ONCE = 500


def labelled_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Labels of all texts' runs, the offsets of the texts, and a digest of each text's words."""
    words = hash_words(column)
    runs = hash_runs(words.hashes, RUN)
    n_words = np.diff(words.first)
    counts = np.maximum(n_words - RUN + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(column)), counts)
    runs = runs[np.arange(first[-1]) + (words.first[:-1] - first[:-1])[text]]
    own = runs ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.ones(len(own), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(own))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    digests = [hashlib.blake2b(words.of(i).tobytes(), digest_size=16).digest() for i in range(len(column))]
    return mix(runs + occurrence * np.uint64(0x9E3779B97F4A7C15)), first, digests


def order_min_hashes(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of sketches for each text that has runs."""
    lengths = np.diff(first)
    begin, lengths = first[:-1][lengths > 0], lengths[lengths > 0]
    out = np.zeros((len(begin), SKETCHES), np.uint64)
    if not len(begin):
        return out
    for k, seed in enumerate(_SEEDS):
        order = labels * seed
        order ^= order >> np.uint64(29)
        order *= np.uint64(0xBF58476D1CE4E5B9)
        places = []
        for _ in range(2):
            smallest = np.repeat(np.minimum.reduceat(order, begin), lengths)
            hits = np.flatnonzero(order == smallest)
            place = hits[np.searchsorted(hits, begin)]
            places.append(place)
            order[place] = _MOST
        early, late = np.minimum(*places), np.maximum(*places)
        out[:, k] = mix(labels[early] * np.uint64(3) + labels[late])
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, _AT_ONCE):
            part = batch.slice(i, _AT_ONCE)
            labels, first, digests = labelled_runs(part.column(1))
            found = order_min_hashes(labels, first).view(np.int64)
            sizes = np.where(np.diff(first) > 0, SKETCHES, 0)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            sketches = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
            empty = np.array([d == _EMPTY for d in digests])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(digests, pa.binary(), mask=empty), sketches], names=["doc_id", "words", "sketches"]
            )


_EMPTY = hashlib.blake2b(b"", digest_size=16).digest()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two label sequences by banded alignment; 0 where it is surely under ``least``."""
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed or not total:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # A path that leaves this band skips more runs than the similarity allows.
    inside = np.abs(at_a - at_b) <= total - 2 * needed + 1
    path = at_b[inside][np.argsort(at_a[inside])]
    if len(path) < needed:
        return 0.0
    matched = len(path)
    if (np.diff(path) < 0).any():
        ends: list[int] = []
        for x in path.tolist():
            i = bisect_left(ends, x)
            ends[i : i + 1] = [x]
        matched = len(ends)
    return matched / (total - matched)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            part = batch.slice(i, 100)
            (a, first_a, _), (b, first_b, _) = labelled_runs(part.column(2)), labelled_runs(part.column(3))
            similar = [
                aligned_similarity(a[first_a[k] : first_a[k + 1]], b[first_b[k] : first_b[k + 1]]) >= SIMILARITY for k in range(part.num_rows)
            ]
            yield part.select([0, 1]).filter(pa.array(similar, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_align, "a bigint, b bigint")


def _sets(sketched: DataFrame) -> DataFrame:
    """key and doc_id: the documents that agree in a sketch have its key."""
    keys = [F.xxhash64(F.lit(k), F.get("sketches", F.lit(k))) for k in range(SKETCHES)]
    return sketched.where(F.size("sketches") > 0).select("doc_id", F.explode(F.array(*keys)).alias("key"))


def _to_heads(keyed: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document b with the smallest id a in each of its sets."""
    heads = keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    return keyed.join(heads, "key").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()


def _crowded(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id of the documents in sets of three or more that are not all in one group."""
    grouped = _grouped(keyed, groups)
    mixed = grouped.groupBy("key").agg(F.count("*").alias("members"), F.min("group").alias("least"), F.max("group").alias("most"))
    mixed = mixed.where("members > 2 AND least < most").select("key")
    return grouped.join(mixed, "key", "left_semi").select("doc_id").distinct()


def _grouped(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    own = groups.select(F.col("id").alias("doc_id"), F.col("class_id").alias("group"))
    return keyed.join(own, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))


def long_sketches(labels: np.ndarray) -> np.ndarray:
    """The keys of one text's long sketches: many smallest labels each, in the order of the text."""
    keys = []
    for size, fits in ((LONG_SKETCH, len(labels) >= LONG_SKETCH), (SHORT_TEXT_SKETCH, len(labels) < LONG_SKETCH / SIMILARITY)):
        for k, seed in enumerate(_LONG_SEEDS if fits else ()):
            order = mix(labels * seed)
            first = np.arange(len(labels)) if len(labels) <= size else np.sort(np.argpartition(order, size)[:size])
            keys.append(hash_runs(labels[first], len(first), size + k)[0])
    return np.array(keys, np.uint64)


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, _AT_ONCE):
            part = batch.slice(i, _AT_ONCE)
            labels, first, _ = labelled_runs(part.column(1))
            keys = [long_sketches(labels[first[k] : first[k + 1]]) for k in range(part.num_rows)]
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "keys"])


def _to_other_groups(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) that join groups: in each set, one member of the largest group with every member outside it."""
    grouped = _grouped(keyed, groups)
    # Another member in each set, so that a document meets many others.
    sizes = grouped.groupBy("key", "group").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("key", "doc_id"), "doc_id"))["doc_id"].alias("one"))
    heads = sizes.groupBy("key").agg(F.max(F.struct("size", "group", "one")).alias("head"), F.count("*").alias("groups")).where("groups > 1")
    met = grouped.join(heads.select("key", "head.group", "head.one").withColumnRenamed("group", "_group"), "key").where("group <> _group")
    return met.select(F.least("doc_id", "one").alias("a"), F.greatest("doc_id", "one").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and class_id, the smallest id of its group of near duplicates.

    Groups are the connected components of similar pairs.  Equal word sequences are
    one document to the search.  In each set of candidates all are aligned with
    the one that has the smallest id, so a group costs one alignment a member.
    Where a set then still has several groups, as with pages of one template, its documents
    get forty longer sketches, which few but similar ones share.  In each set of these, the
    documents outside the largest group are aligned with one of that group.  So a
    document has at most fifty alignments or so, however large the crowd.

    Documents with one to four words match equal ones only.  A document without
    words (null, empty) or without an id is a group of its own.  Rows that
    share an id are one document.  Other columns are not read.
    """
    with intermediate_tables(docs.sparkSession):
        return stored(_groups(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))), "near-duplicates", result=True)


def _groups(rows: DataFrame) -> DataFrame:
    sketched = stored(rows.mapInArrow(_sketch, "doc_id bigint, words binary, sketches array<bigint>"), "sketches")
    known = sketched.where("doc_id IS NOT NULL AND words IS NOT NULL")
    first = known.groupBy("words").agg(F.min("doc_id").alias("a"))
    copies = known.select("words", F.col("doc_id").alias("b")).join(first, "words").where("a <> b").select("a", "b")
    distinct = known.join(first.select(F.col("a").alias("doc_id"), "words"), ["doc_id", "words"], "left_semi")

    keyed = _sets(distinct)
    pairs = stored(_to_heads(keyed), "pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(rows.join(involved.hint("merge"), "doc_id", "left_semi"), "candidate-texts")
    links = stored(_verified(pairs, texts), "similar")

    groups = components(links)
    crowd = texts.join(_crowded(keyed, groups), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text")
    crowd = stored(crowd.mapInArrow(_long_sketches, "doc_id bigint, keys array<bigint>"), "long-sketches")
    for part in range(_ROUNDS):
        if part:  # groups that joined in one round need no more comparisons in the next
            groups = components(links)
        keys = crowd.select("doc_id", F.posexplode("keys").alias("_at", "key")).where(F.col("_at") % _ROUNDS == part).drop("_at")
        across = stored(_to_other_groups(keys, groups).join(pairs, ["a", "b"], "left_anti"), "pairs")
        pairs, links = pairs.union(across), links.union(stored(_verified(across, texts), "similar"))
    final = components(links.union(copies)).withColumnRenamed("id", "_id")
    return sketched.join(final, sketched["doc_id"] == final["_id"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
