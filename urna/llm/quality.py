"""A text quality classifier on learned embeddings of words and parts of words.

Words, pairs of neighbouring words and 4-byte character runs are hashed to
rows of an embedding table.  A document is the average of its rows, and a
softmax over that average tells good texts from bad.  Numpy fits the table by
stochastic gradient descent on a bounded sample of labelled documents.

After training, a feature adds one fixed number to the log-odds, so scoring
whole texts is one table look-up for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm.store import table
from urna.llm.words import hash_words, mix, text_bytes

ROWS = 1 << 16
SIZE = 16
#: The most labelled documents of each class that are trained on.
PER_CLASS = 1500
THRESHOLD = 0.3
_REPEAT = np.uint64(7)


@dataclass
class QualityModel:
    """Log-odds for each embedding row, and of a text without features."""

    weight: np.ndarray
    bias: float
    share_good: float  #: the score of a text without words


def _features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Embedding rows of words, word pairs and 4-byte runs, each with the offsets of the texts.

    A pair of equal words has one row of its own, whatever the word.
    """
    words = hash_words(column)
    data, offsets = text_bytes(column)
    h = words.hashes
    pairs = np.where(h[1:] == h[:-1], _REPEAT, mix(h[1:] + h[:-1] * np.uint64(3))) if len(h) > 1 else h[:0]
    runs = np.zeros(max(0, len(data) - 3), np.uint32)
    for i in range(4 if len(runs) else 0):
        runs += data[i : i + len(runs)].astype(np.uint32) << np.uint32(8 * i)
    runs *= np.uint32(2654435761)
    row = lambda x: (x & np.uint64(ROWS - 1)).astype(np.uint16)
    return [
        (row(h), words.first),
        (row(pairs), words.first),
        ((runs >> np.uint32(16)).astype(np.uint16), offsets),
    ]


def _spans(kind: int, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's features begin and end: runs that reach into the next text are left out."""
    reach = (0, 1, 3)[kind]
    begin = np.minimum(first[:-1], n)
    return begin, np.clip(np.maximum(first[1:] - reach, begin), 0, max(n, 0))


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """The probability of a good text for each text."""
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for kind, (rows, first) in enumerate(_features(column)):
        sums = np.concatenate([[0.0], np.cumsum(model.weight[rows], dtype=np.float64)])
        begin, end = _spans(kind, first, len(rows))
        total += sums[end] - sums[begin]
        count += end - begin
    return np.where(count > 0, (1 + np.tanh((total / np.maximum(count, 1) + model.bias) / 2)) / 2, model.share_good)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct embedding rows and how often each occurs."""
    for batch in batches:
        found = _features(batch.column(1))
        spans = [_spans(k, first, len(rows)) for k, (rows, first) in enumerate(found)]
        bags = []
        for i in range(batch.num_rows):
            own = np.concatenate([rows[b[i] : e[i]] for (rows, _), (b, e) in zip(found, spans)])
            bags.append(np.unique(own, return_counts=True))
        columns = [batch.column(0), pa.array([r.tobytes() for r, _ in bags], pa.binary()), pa.array([c.astype("<u4").tobytes() for _, c in bags], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["good", "rows", "counts"])


def fit(bags: list[tuple[int, bytes, bytes]], share_good: float, epochs: int = 6, rate: float = 1.0, seed: int = 5) -> QualityModel:
    """Train on (label, embedding rows, counts); ``share_good`` is the share of good texts to expect."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 1 / SIZE, (ROWS, SIZE)).astype(np.float32)
    out = np.zeros((2, SIZE), np.float32)
    texts = [(good, np.frombuffer(r, np.uint16), np.frombuffer(c, "<u4")) for good, r, c in bags]
    texts = [(good, rows, (n / n.sum()).astype(np.float32)) for good, rows, n in texts if len(rows)]
    steps = epochs * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = rng.permutation(len(texts))
        good, rows, share = texts[order[step % len(texts)]]
        mean = share @ table[rows]
        odds = out @ mean
        p = np.exp(odds - odds.max())
        p /= p.sum()
        error = -p
        error[good] += 1
        now = rate * (1 - step / steps)
        change = now * (error @ out)
        out += now * np.outer(error, mean)
        table[rows] += np.outer(share, change) * min(len(rows), 50)
    classes = [sum(1 for t in texts if t[0] == k) for k in (0, 1)]
    trained = np.log(max(classes[1], 1) / max(classes[0], 1))
    expected = min(max(share_good, 0.01), 0.99)
    return QualityModel(table @ (out[1] - out[0]), float(np.log(expected / (1 - expected)) - trained), share_good)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` documents (doc_id, text) of each value of ``quality`` in ``labels``.

    The labelled rows are drawn by a hash of their id, so the sample is the
    same in every run.  Rows without an id or a label of 0 or 1 are ignored.
    Without both classes every text gets the share of good labels as its score.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("good"))
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1) if counts else 0.5
    drawn = [known.where(F.col("good") == k).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for k in (0, 1)]
    sample = docs.join(F.broadcast(drawn[0].union(drawn[1])), docs["doc_id"] == F.col("_id"))
    bags = sample.select("good", docs["text"].cast("string").alias("text")).mapInArrow(_bags, "good int, rows binary, counts binary")
    # The order of rows must not depend on which task ends first.
    rows = sorted((r["good"], bytes(r["rows"]), bytes(r["counts"])) for r in bags.collect())
    if len({r[0] for r in rows}) < 2:
        return QualityModel(np.zeros(ROWS, np.float32), float(np.log((share + 0.01) / (1.01 - share))), share)
    return fit(rows, share)


def score(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score and predicted (1 if the score reaches ``threshold``) for every row.

    Only the text is read for the score.  A null or empty text gets the share of good
    labels as its score; repeated rows get equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score_texts(part.column(1), model))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                yield part.filter(pa.array(score_texts(part.column(at), model) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id):
    """A fifth of all documents, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def trained_on(spark: SparkSession, folder: str) -> QualityModel:
    """The model from the labels of the folder, held-out documents left aside."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return train(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document by a model that never saw the held-out fifth."""
    scored = score(table(spark, folder, "documents"), trained_on(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
