"""Removing passages that an earlier document already has, by recompression.

Recompression rewrites all texts at once in rounds.  A round gives every run
of equal symbols one name, then names pairs of neighbours: a symbol's name
puts it in the left or the right half of the alphabet, and a left one joins a
right one behind it.  Names are digests of what they stand for, so all tasks
agree on them without a shared dictionary, and equal substrings get equal
symbols but for a few at either end.

A repeat of thirteen words therefore shows as an interior symbol that occurs
in several documents.  Two exchanges make use of that:

1. every window sends the name of one interior symbol, and most windows, whose
   symbol is in one document only, are done;
2. the others send a digest of their thirteen words, which tells the smallest
   document that has the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm.store import table
from urna.llm.words import hash_runs, hash_words, mix

WINDOW = 13
_AT_ONCE = 1000
_SENT = "bucket int, settled boolean, docs binary, names binary"
_FOUND = "part int, docs binary, names binary"
_FAR = 1 << 40


def _round(name, text, low, high):
    """One round over the symbols: runs, then pairs.

    ``low`` and ``high`` bound the words that a symbol's existence depends on; a
    symbol next to the end of its text depends on words that are not there.
    """

    def neighbours(text, low, high):
        left, right = np.full(len(text), -_FAR), np.full(len(text), _FAR)
        same = text[1:] == text[:-1]
        left[1:][same], right[:-1][same] = low[:-1][same], high[1:][same]
        return left, right

    begins = np.ones(len(name), bool)
    begins[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    length = np.diff(np.append(first, len(name))).astype(np.uint64)
    last = first + length.astype(np.int64) - 1
    left, right = neighbours(text, low, high)
    name = np.where(length > 1, mix(name[first] + length), name[first])
    text, low, high = text[first], left[first], right[last]

    goes_left = (mix(name) >> np.uint64(63)) == 0
    joins = np.zeros(len(name), bool)
    joins[:-1] = goes_left[:-1] & ~goes_left[1:] & (text[1:] == text[:-1])
    joined = np.zeros(len(name), bool)
    joined[1:] = joins[:-1]
    left, right = neighbours(text, low, high)
    after = np.flatnonzero(joins) + 1
    new_name, new_high = name.copy(), np.where(goes_left, right, high)
    new_low = np.where(goes_left, low, left)
    new_name[joins] = mix(name[joins] * np.uint64(3) + name[after])
    new_high[joins] = high[after]
    keep = ~joined
    return new_name[keep], text[keep], new_low[keep], new_high[keep]


def interior_names(words: np.ndarray, text: np.ndarray, starts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window, the name of a symbol with its neighbours that depends on the window's words only.

    There are as many rounds as leave symbols that often fit in a window, and
    later names replace earlier ones.  Of several, the window takes the one with the smallest name.
    A window without any, as inside a long run of one word, gets a name of its own words.
    """
    chosen = hash_runs(words, window, salt=1)[starts]
    name, where, low, high = words, text, np.arange(len(words)), np.arange(1, len(words) + 1)
    for _ in range(max(1, window // 6)):
        name, where, low, high = _round(name, where, low, high)
        if len(name) < 3:
            break
        three = mix(name[:-2] * np.uint64(5) + name[1:-1] * np.uint64(3) + name[2:])
        begin, end = low[:-2], high[2:]
        fits = (where[:-2] == where[2:]) & (end - begin <= window) & (begin >= 0)
        three, begin, end = three[fits], begin[fits], end[fits]
        if not len(three):
            break
        # How many symbols begin before a word, and how many end by it.
        at = np.cumsum(np.bincount(begin + 1, minlength=len(words) + 1))[starts]
        stop = np.cumsum(np.bincount(end, minlength=len(words) + 1))[starts + window]
        best = np.full(len(starts), np.uint64(0xFFFFFFFFFFFFFFFF))
        for i in range(int((stop - at).max(initial=0))):
            some = np.flatnonzero(at + i < stop)
            best[some] = np.minimum(best[some], three[at[some] + i])
        chosen = np.where(at < stop, best, chosen)
    return chosen


def _windows(column: pa.Array, window: int = WINDOW):
    """Words of a column, the text of each word, and where windows start."""
    words = hash_words(column)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    at = np.arange(max(0, len(text) - window + 1))
    return words, text, at[text[at] == text[at + window - 1]]


def _distinct(docs: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (name, doc), by name and then doc."""
    order = np.lexsort((docs, names))
    docs, names = docs[order], names[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (docs[1:] != docs[:-1])
    return docs[new], names[new]


def _send(docs: np.ndarray, names: np.ndarray, buckets: int, all_settled: bool) -> Iterator[pa.RecordBatch]:
    """One entry a name for its bucket; what is already known here is sent as settled.

    Of several documents here with one name, all (``all_settled``) or all but
    the first are known to repeat.  The first stands for them elsewhere, so a
    name that very many documents have costs one entry for each call.
    """
    docs, names = _distinct(docs, names)
    first = np.ones(len(names), bool)
    first[1:] = names[1:] != names[:-1]
    several = ~first
    if all_settled:
        several[:-1] |= ~first[1:]
    rows = []
    for settled, own in ((False, first), (True, several)):
        d, k = docs[own], names[own]
        bucket = (k % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((d, bucket))
        d, k, bucket = d[order], k[order], bucket[order]
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        rows += [(b, settled, d[i:j].tobytes(), k[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
    if rows:
        types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["bucket", "settled", "docs", "names"])


def _unpack(column, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _part(docs: np.ndarray, parts: int) -> np.ndarray:
    """The part of the documents that an id belongs to; ``_part_column`` says the same in Spark."""
    docs = docs.astype(np.int64)
    return (docs ^ (docs >> 15) ^ (docs >> 30)) % parts


def _part_column(parts: int) -> Column:
    doc = F.col("doc_id")
    mixed = doc.bitwiseXOR(F.shiftright(doc, 15)).bitwiseXOR(F.shiftright(doc, 30))
    return F.pmod(F.coalesce(mixed, F.xxhash64("text")), F.lit(parts)).cast("int")


def _meet(parts: int, keep_first: bool):
    """In each bucket, the entries whose name several documents have; without the smallest if not ``keep_first``."""

    def run(bucket: pa.Table) -> pa.Table:
        asked = bucket.filter(pc.invert(bucket["settled"]))
        docs, names = _distinct(_unpack(asked["docs"], np.int64), _unpack(asked["names"], np.uint64))
        again = np.zeros(len(names), bool)
        again[1:] = names[1:] == names[:-1]
        if keep_first:
            again[:-1] |= again[1:]
        known = bucket.filter(bucket["settled"])
        docs = np.concatenate([docs[again], _unpack(known["docs"], np.int64)])
        names = np.concatenate([names[again], _unpack(known["names"], np.uint64)])
        part = _part(docs, parts)
        order = np.lexsort((docs, part))
        docs, names, part = docs[order], names[order], part[order]
        cuts = np.searchsorted(part, np.arange(parts + 1))
        rows = [(p, docs[i:j].tobytes(), names[i:j].tobytes()) for p, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
        return pa.table({n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate([("part", pa.int32()), ("docs", pa.binary()), ("names", pa.binary())])})

    return run


def _told(found: pa.Table) -> np.ndarray:
    """What a part was told, as one sorted number for each (doc, name)."""
    return np.unique(_pair(_unpack(found["docs"], np.int64), _unpack(found["names"], np.uint64)))


def _pair(docs: np.ndarray, names: np.ndarray) -> np.ndarray:
    return mix(docs.astype(np.uint64)) ^ names


def _among(values: np.ndarray, told: np.ndarray) -> np.ndarray:
    if not len(told):
        return np.zeros(len(values), bool)
    return told[np.minimum(np.searchsorted(told, values), len(told) - 1)] == values


def _texts(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Documents a thousand at a time."""
    for batch in docs.select(["doc_id", "text"]).to_batches():
        for i in range(0, batch.num_rows, _AT_ONCE):
            yield batch.slice(i, _AT_ONCE)


def _kept(text: str | None, covered: np.ndarray) -> str:
    words = (text or "").encode().split()
    return b" ".join([w for w, gone in zip(words, covered.tolist()) if not gone]).decode()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and the ``kept`` words, joined by one space, of each document.

    A word goes if one of the windows of thirteen words around it also starts
    in a document with a smaller id.  Windows are judged on the texts as they
    came.  Null and empty texts have no words.  A document without an id keeps
    all its words and removes none; rows that share an id don't remove each
    other's words.  Other columns are not read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) | 1
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _texts(pa.Table.from_batches([batch])):
                words, text, starts = _windows(part["text"])
                ids = part["doc_id"].to_numpy(zero_copy_only=False)[text[starts]]
                yield from _send(ids, interior_names(words.hashes, text, starts), parts, all_settled=True)

    def digest_windows(own: pa.Table, found: pa.Table) -> pa.Table:
        told, out = _told(found), []
        for part in _texts(own.filter(own["doc_id"].is_valid())):
            words, text, starts = _windows(part["text"])
            ids = part["doc_id"].to_numpy(zero_copy_only=False)[text[starts]]
            open_ = _among(_pair(ids, interior_names(words.hashes, text, starts)), told)
            digests = hash_runs(words.hashes, WINDOW)[starts[open_]]
            out += _send(ids[open_], digests, parts, all_settled=False)
        return pa.Table.from_batches(out, schema=_sent_schema())

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        told, out = _told(found), []
        for part in _texts(own):
            words, text, starts = _windows(part["text"])
            given = part["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            ids = part["doc_id"].fill_null(0).to_numpy()[text[starts]]
            gone = _among(_pair(ids, hash_runs(words.hashes, WINDOW)[starts]), told) & given[text[starts]]
            edges = np.zeros(len(text) + 1, np.int64)
            edges[starts[gone]] += 1
            edges[starts[gone] + WINDOW] -= 1
            covered = np.cumsum(edges)[:-1] > 0
            first = words.first
            kept = [_kept(t, covered[first[i] : first[i + 1]]) for i, t in enumerate(part["text"].to_pylist())]
            removed = np.concatenate([[0], np.cumsum(covered)])
            out.append(
                pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(first)), pa.array(removed[first[1:]] - removed[first[:-1]]), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )
            )
        return pa.Table.from_batches(out, schema=_CUT)

    # Both steps that need the texts read the same exchange of them.
    dealt = rows.withColumn("part", _part_column(parts))
    by_part = lambda found: dealt.groupBy("part").cogroup(found.groupBy("part"))
    symbols = rows.where("doc_id IS NOT NULL").mapInArrow(name_symbols, _SENT)
    shared = symbols.groupBy("bucket").applyInArrow(_meet(parts, keep_first=True), _FOUND)
    windows = by_part(shared).applyInArrow(digest_windows, _SENT)
    repeats = windows.groupBy("bucket").applyInArrow(_meet(parts, keep_first=False), _FOUND)
    return by_part(repeats).applyInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


_CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _sent_schema() -> pa.Schema:
    return pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("docs", pa.binary()), ("names", pa.binary())])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one has in the same order, and a digest of the words left."""
    done = remove_repeats(table(spark, folder, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
