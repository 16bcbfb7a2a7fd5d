"""Finding benchmark items inside documents.

Features are runs of five words.  Every document is read as windows as long as
a benchmark item, and a window's SimHash is made from the features that the
benchmark knows; windows without any cannot be similar to an item.  An index
of the items' fingerprints in four 16-bit blocks finds all that differ in at
most nineteen bits, since one block at least then differs in at most four.  The
weighted Jaccard similarity of the features decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm.store import table
from urna.llm.words import PUNCTUATION, WHITE_SPACE, hash_runs, hash_words

RUN = 5
SIMILARITY = 0.8
BLOCKS = 4
BLOCK_RADIUS = 4
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Items that one pass over the documents looks for; more items take more passes.  A task's tables take about 20 KB an item.
ITEMS_A_PASS = 5_000
_AT_ONCE = 1 << 22
_CHANGES = np.arange(1 << 16, dtype=np.uint16)
_CHANGES = _CHANGES[np.bitwise_count(_CHANGES) <= BLOCK_RADIUS]
_SEPARATORS = WHITE_SPACE + PUNCTUATION
_FOUND = "doc_id bigint, item_id bigint, similarity double, start_word bigint, n_words int"


def _normal(column: pa.Array):
    return hash_words(pc.utf8_lower(pc.fill_null(column, "")), _SEPARATORS)


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    """64 sums a row to one 64-bit number a row."""
    return np.packbits(sums > 0, axis=1).view("<u8").ravel()


def _bits(features: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each feature."""
    return np.unpackbits(features.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


@dataclass
class ItemIndex:
    """Benchmark items by their length in words."""

    features: np.ndarray  # all features of all items, sorted
    by_length: dict[int, list[tuple[int, Counter]]]
    prints: dict[int, np.ndarray]  # fingerprints, in the order of ``by_length``
    tables: dict[int, list[tuple[np.ndarray, np.ndarray]]] = field(default_factory=dict)

    def near_values(self, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block, the items that have a value within its radius: where each value's items begin, and the items.

        Made when first asked for, so that only fingerprints travel to the tasks.
        """
        if length not in self.tables:
            self.tables[length] = []
            for b in range(BLOCKS):
                reached = (_block(self.prints[length], b)[:, None] ^ _CHANGES).ravel()
                begins = np.concatenate([[0], np.cumsum(np.bincount(reached, minlength=1 << 16))])
                items = np.argsort(reached, kind="stable") // len(_CHANGES)
                self.tables[length].append((begins.astype(np.int32), items.astype(np.uint16 if len(self.prints[length]) <= 1 << 16 else np.int32)))
        return self.tables[length]


def _block(prints: np.ndarray, b: int) -> np.ndarray:
    return (prints >> np.uint64(16 * b)).astype(np.uint16)


def build_index(items: list[tuple[int, str | None]]) -> ItemIndex:
    """Items with fewer than five words have no feature and are left out."""
    by_length: dict[int, list[tuple[int, Counter]]] = {}
    prints: dict[int, list[np.ndarray]] = {}
    words = _normal(pa.array([text for _, text in items], pa.string()))
    everything = [np.zeros(0, np.uint64)]
    for i, (item_id, _) in enumerate(items):
        own = hash_runs(words.of(i), RUN)
        if len(own):
            n = len(own) + RUN - 1
            by_length.setdefault(n, []).append((item_id, Counter(own.tolist())))
            prints.setdefault(n, []).append(_fingerprint(_bits(own).sum(axis=0, keepdims=True)))
            everything.append(own)
    return ItemIndex(np.unique(np.concatenate(everything)), by_length, {n: np.concatenate(found) for n, found in prints.items()})


def near_items(windows: np.ndarray, index: ItemIndex, length: int) -> np.ndarray:
    """(window, item) of all fingerprints within the radius, each pair once and in order."""
    prints, found = index.prints[length], [np.zeros((0, 2), np.int64)]
    step = max(1, _AT_ONCE // len(prints))
    for i in range(0, len(windows), step):
        some = windows[i : i + step]
        for b, (begins, items) in enumerate(index.near_values(length)):
            value = _block(some, b).astype(np.int64)
            count = begins[value + 1] - begins[value]
            window = np.repeat(np.arange(len(some)), count)
            item = items[np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + begins[value][window]].astype(np.int64)
            near = np.bitwise_count(some[window] ^ prints[item]) <= RADIUS
            found.append(np.stack([window[near] + i, item[near]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def find_items(column: pa.Array, index: ItemIndex) -> list[tuple[int, int, float, int, int]]:
    """(text, item_id, similarity, first word, words) of the best window for each item that a text contains."""
    words = _normal(column)
    runs = hash_runs(words.hashes, RUN)
    if not len(runs) or not len(index.features):
        return []
    seen = np.zeros(1 << 20, bool)
    seen[index.features >> np.uint64(44)] = True
    at = np.flatnonzero(seen[runs >> np.uint64(44)])
    at = at[index.features[np.minimum(np.searchsorted(index.features, runs[at]), len(index.features) - 1)] == runs[at]]
    text = np.searchsorted(words.first, at, side="right") - 1
    inside = at + RUN <= words.first[text + 1]
    at, text = at[inside], text[inside]
    if not len(at):
        return []
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_bits(runs[at]), axis=0, dtype=np.int32)])
    for length, items in index.by_length.items():
        # A window that starts with an unknown feature is no better than the one that starts at its first known one.
        stop = np.minimum(at + length, words.first[text + 1]) - RUN
        end = np.searchsorted(at, stop, side="right")
        windows = _fingerprint(sums[end] - sums[: len(at)])
        for w, item in near_items(windows, index, length).tolist():
            item_id, features = items[item]
            known = Counter(runs[at[w] : stop[w] + 1].tolist())
            both = sum((known & features).values())
            similarity = both / (sum(known.values()) + sum(features.values()) - both)
            key = (int(text[w]), item_id)
            if similarity >= SIMILARITY and similarity > best.get(key, (0,))[0]:
                best[key] = similarity, int(at[w] - words.first[text[w]]), int(stop[w] + RUN - at[w])
    return [(i, item_id, *found) for (i, item_id), found in best.items()]


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", items_a_pass: int = ITEMS_A_PASS
) -> DataFrame:
    """doc_id, item_id, similarity and place (in words) of each benchmark item in each document.

    Letter case and ASCII punctuation do not count.  ``benchmark`` has item_id
    and text.  Null and empty texts contain nothing, and items of fewer than
    five words are in nothing.  Of equally similar places the first counts.  Repeated documents are reported as often as
    they occur; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], _FOUND)
    waiting: list[tuple[int, str | None]] = []

    def one_pass(some: list[tuple[int, str | None]]) -> DataFrame:
        index = spark.sparkContext.broadcast(build_index(some))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, 1000):
                    part = batch.slice(i, 1000)
                    hits = find_items(part.column(1), index.value)
                    if hits:
                        texts, *rest = zip(*hits)
                        types = [pa.int64(), pa.float64(), pa.int64(), pa.int32()]
                        columns = [part.column(0).take(pa.array(texts)), *[pa.array(c, t) for c, t in zip(rest, types)]]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "similarity", "start_word", "n_words"])

        return rows.mapInArrow(run, _FOUND)

    for row in items.toLocalIterator():
        waiting.append((row["item_id"], row["text"]))
        if len(waiting) == items_a_pass:
            found, waiting = found.union(one_pass(waiting)), []
    return found.union(one_pass(waiting)) if waiting else found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
