"""Document fingerprints that estimate overlap without the texts.

A text's shingles are its runs of five words; a text of one to four words is a
single shingle.  The fingerprint keeps the smallest 256 hashes of the distinct
shingles (a bottom-k sketch).  Fingerprints of parts merge into that of the
whole, and two of them tell how far their texts agree, how much of one the
other contains, and how many distinct shingles there are.  Up to 256 distinct
shingles all of this is exact; beyond, the standard error of a resemblance r
is about sqrt(r (1 - r)) / 16.

Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 5
KEPT = 256
_BITS = 48


def _with(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)`` with ``value`` computed once, however often ``f`` uses it."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def _hash(words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(words), 64 - _BITS)


def _smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, KEPT)


def sketch(text: Column) -> Column:
    """The smallest shingle hashes of ``text``, ascending; none for a null text or one without words."""
    words = F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")

    def shingles(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (RUN - 1)), lambda i: _hash(F.slice(w, i, RUN)))
        return F.when(F.size(w) >= RUN, runs).when(F.size(w) > 0, F.array(_hash(w))).otherwise(F.array().cast("array<bigint>"))

    return _smallest(F.array_distinct(_with(words, shingles)))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    return _smallest(F.array_union(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Shared distinct shingles over all distinct shingles of two texts, 0 to 1; 1 if neither has any."""

    def share(both: Column) -> Column:
        shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
        return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))

    return _with(merge(a, b), share)


def distinct_shingles(a: Column) -> Column:
    """How many distinct shingles the sketched text has."""
    estimate = F.lit(float((KEPT - 1) * (1 << _BITS))) / F.element_at(a, -1)
    return F.when(F.size(a) < KEPT, F.size(a).cast("double")).otherwise(estimate)


def containment(a: Column, b: Column) -> Column:
    """The share of the first text's distinct shingles that the second has too; 1 if it has none."""
    shared = resemblance(a, b) * distinct_shingles(merge(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def merged(sketches: DataFrame, by: list[str], sketch_col: str = "sketch") -> DataFrame:
    """One sketch for each group of ``by``: that of all its parts together.

    A group's hashes are cut to the smallest ones before they are exchanged, so
    groups may be of any size.  Groups without any shingle have an empty sketch.
    """
    hashes = sketches.select(*by, F.explode_outer(sketch_col).alias("_hash")).distinct()
    first = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_hash").asc_nulls_last()))).where(F.col("_rank") <= KEPT)
    return first.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col))


def written(a: Column) -> Column:
    """A sketch as text: twelve hexadecimal digits for each hash, ascending."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), _BITS // 4, "0")), "")
