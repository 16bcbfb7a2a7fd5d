"""Hard negatives for training embedding models.

For an anchor vector, positives are the most similar vectors with its label.
Hard negatives are vectors with another label whose similarity lies within a
band below that of a positive: close enough to teach, not so close that they
are probably positives without the label.

Similarity is the inner product of integer vectors, so ranks and limits are
exact.  Each vector stores its length and its angles to a few reference
directions.  The angle between two vectors lies between the difference and the
sum of their angles to a reference, which bounds their inner product.  Vectors
are kept in windows of similar angles, and only windows whose bounds overlap
the scores in question are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urna.llm.store import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Negatives score at least and at most these percentages of the positive.
BAND = (30, 90)

REFERENCES = 8
WINDOW = 256
#: Vectors, and anchors, that one task holds at once.
BLOCK = 32_768
_ANCHORS_AT_ONCE = 64
#: More than the rounding error of an angle stored in 32 bits.
_SLACK = 1e-5

_PREPARED = "id bigint, label bigint, vector array<bigint>, norm double, angles array<float>"


def integer_vectors(df: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """id, label and vector of the usable rows, with each component x as floor(scale * x).

    Rows without an id, label or vector, or with a component that is null or not
    finite, are left out.  Of rows that share an id, the one with the smallest label, then vector, stays.
    """
    rows = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).cast("array<double>").alias("x")
    )
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL").where(usable)
    whole = rows.select("id", F.struct("label", F.transform("x", lambda v: F.floor(v * scale)).alias("vector")).alias("row"))
    return whole.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = max(width or 0, lengths.max(initial=0))
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _with_angles(references: list[list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    width = max(map(len, references), default=0)
    directions = np.array([r + [0] * (width - len(r)) for r in references], float).reshape(len(references), width)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width).astype(float)
            norms = np.linalg.norm(vectors, axis=1)
            wide = np.pad(directions, ((0, 0), (0, vectors.shape[1] - width)))
            cosines = np.divide(vectors @ wide.T, norms[:, None], out=np.zeros((len(norms), len(wide))), where=norms[:, None] > 0)
            angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
            offsets = pa.array(np.arange(len(norms) + 1, dtype=np.int32) * len(wide))
            lists = pa.ListArray.from_arrays(offsets, pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), lists], names=[*batch.schema.names, "norm", "angles"])

    return prepare


@dataclass
class _Vectors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> _Vectors:
        column = lambda name: table.column(name).to_numpy()
        return cls(column("id"), column("label"), _matrix(table.column("vector")), column("norm"), _matrix(table.column("angles")).astype(float))

    def take(self, at: np.ndarray | slice) -> _Vectors:
        return _Vectors(self.ids[at], self.labels[at], self.vectors[at], self.norms[at], self.angles[at])


class _Windows:
    """Vectors in windows of one label and similar angles, with bounds on their inner products."""

    def __init__(self, rows: _Vectors):
        nearest = rows.angles.argmin(axis=1) if rows.angles.shape[1] else np.zeros(len(rows.ids), int)
        angle = rows.angles.min(axis=1, initial=np.pi)
        self.rows = rows = rows.take(np.lexsort((angle, nearest, rows.labels)))
        at = np.arange(len(rows.ids))
        new = np.append(True, rows.labels[1:] != rows.labels[:-1])
        in_label = at - np.maximum.accumulate(np.where(new, at, 0))
        self.starts = np.flatnonzero(in_label % WINDOW == 0)
        self.sizes = np.diff(np.append(self.starts, len(at)))
        self.labels = rows.labels[self.starts]
        self.angles = [f.reduceat(rows.angles, self.starts, axis=0) for f in (np.minimum, np.maximum)]
        self.norms = [f.reduceat(rows.norms, self.starts) for f in (np.minimum, np.maximum)]

    def bounds(self, anchors: _Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor with the vectors of each window."""
        own, (least, most) = anchors.angles[:, None, :], self.angles
        near = np.maximum(0, np.maximum(least - own, own - most)).max(axis=2, initial=0) - _SLACK
        # The angle is at most the sum of both angles, and at most what that sum lacks to a full turn.
        low, high = own + least, own + most
        far = np.where(high <= np.pi, high, np.where(low >= np.pi, 2 * np.pi - low, np.pi)).min(axis=2, initial=np.pi) + _SLACK
        near, far = np.cos(np.maximum(near, 0)), np.cos(np.minimum(far, np.pi))
        small, large = (anchors.norms[:, None] * n for n in self.norms)
        upper, lower = near * np.where(near > 0, large, small), far * np.where(far < 0, large, small)
        room = 1 + 1e-9 * large
        return lower - room, upper + room

    def scores(self, anchors: _Vectors, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores with the rows of the wanted windows (anchor by window), and where they are."""
        width = max(anchors.vectors.shape[1], self.rows.vectors.shape[1])
        a, b = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (anchors.vectors, self.rows.vectors))
        if anchors.norms.max(initial=0) * self.rows.norms.max(initial=0) < 2**52:
            a, b = a.astype(float), b.astype(float)  # still exact, and much faster
        found = np.zeros((len(a), len(b)), np.int64)
        for w in np.flatnonzero(wanted.any(axis=0)):
            rows, who = slice(self.starts[w], self.starts[w] + self.sizes[w]), np.flatnonzero(wanted[:, w])
            found[who, rows] = a[who] @ b[rows].T
        return found, np.repeat(wanted, self.sizes, axis=1)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, in order; equal ones by smaller id."""
    among = np.arange(len(scores))
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def _each_block(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[_Vectors, slice, _Windows]]:
    if anchors.num_rows and rows.num_rows:
        everyone, windows = _Vectors.read(anchors), _Windows(_Vectors.read(rows))
        for i in range(0, anchors.num_rows, _ANCHORS_AT_ONCE):
            part = slice(i, i + _ANCHORS_AT_ONCE)
            yield everyone.take(part), part, windows


def _as_table(names: list[str], rows: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def _find_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        for some, _, windows in _each_block(anchors, rows):
            lower, upper = windows.bounds(some)
            same = windows.labels == some.labels[:, None]
            # A window of k others that all score at least this much makes any lower one needless.
            sure = np.where(same & (windows.sizes > k), lower, -np.inf).max(axis=1, initial=-np.inf)
            scores, known = windows.scores(some, same & (upper >= sure[:, None]))
            for i, own in enumerate(some.ids):
                at = np.flatnonzero(known[i] & (windows.rows.ids != own))
                at = at[_first(scores[i, at], windows.rows.ids[at], k)]
                out.append((np.full(len(at), own), windows.rows.ids[at], scores[i, at]))
        return _as_table(["anchor_id", "positive_id", "positive_score"], out)

    return find


def _find_negatives(k: int, band: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        positives = anchors.column("positives").to_pylist()
        for some, part, windows in _each_block(anchors, rows):
            lower, upper = windows.bounds(some)
            limits = [[(p["positive_id"], s := p["positive_score"], -(-band[0] * s // 100), band[1] * s // 100) for p in own] for own in positives[part]]
            least, most = (np.array([f(x[i] for x in own) for own in limits])[:, None] for f, i in ((min, 2), (max, 3)))
            scores, known = windows.scores(some, (windows.labels != some.labels[:, None]) & (upper >= least) & (lower <= most))
            known &= (scores >= least) & (scores <= most)
            for i, own in enumerate(some.ids):
                at = np.flatnonzero(known[i])
                found, ids = scores[i, at], windows.rows.ids[at]
                for positive, score, low, high in limits[i]:
                    inside = np.flatnonzero((found >= low) & (found <= high))
                    inside = inside[_first(found[inside], ids[inside], k)]
                    out.append((*(np.full(len(inside), x) for x in (own, positive, score)), ids[inside], found[inside]))
        return _as_table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], out)

    return find


def _against_all(anchors: DataFrame, vectors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``find`` applied to every block of anchors with every block of vectors."""
    n, m = vectors.count(), anchors.count()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # More blocks than memory asks for keep all tasks busy, as long as the copied anchors stay fewer than the vectors.
    blocks = max(-(-n // BLOCK), min(tasks, n // max(m, 1)), 1)
    anchor_blocks = max(-(-m // BLOCK), 1)
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    place = lambda k: F.pmod(F.xxhash64("id"), F.lit(k)).cast("int")
    a = anchors.select("*", place(anchor_blocks).alias("_a"), every(blocks).alias("_b"))
    b = vectors.select("*", place(blocks).alias("_b"), every(anchor_blocks).alias("_a"))
    return a.groupBy("_a", "_b").cogroup(b.groupBy("_a", "_b")).applyInArrow(find, schema)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` are rows of ``integer_vectors``; ``anchors`` has the ids of those to find negatives for.
    An anchor's positives are the other vectors of its label with the highest scores, and a
    positive's negatives those of other labels with the highest scores within ``band``, in percent of
    the positive's score.  Equal scores go by smaller id.  Where there are fewer, all are
    taken; an anchor without positives, or a positive without negatives, has no row.  A
    vector that is shorter than others counts as ending in zeros.  Scores must stay below 2**56.
    """
    vectors = stored(vectors, "integer-vectors")
    some = vectors.where(F.exists("vector", lambda v: v != 0)).orderBy(F.xxhash64("id"), "id").limit(REFERENCES)
    references = [row["vector"] for row in some.select("vector").collect()]
    vectors = stored(vectors.mapInArrow(_with_angles(references), _PREPARED), "vector-angles")
    anchors = stored(vectors.join(anchors.select("id").distinct(), "id", "left_semi"), "anchors")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _against_all(anchors, vectors, _find_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = near.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(anchors.join(near, "id"), "anchors-with-positives")

    found = _against_all(
        asking, vectors, _find_negatives(negatives, band), "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
