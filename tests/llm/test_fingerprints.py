"""Fingerprints against the texts' shingle sets."""

import random

from pyspark.sql import functions as F

from urna.llm.fingerprints import KEPT, containment, distinct_shingles, merged, resemblance, sketch, written


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_estimates_follow_the_shingle_sets(spark):
    r = random.Random(3)
    words = [r.choice("abcdefghij") + str(r.randrange(50)) for _ in range(20_000)]
    long = " ".join(words)
    texts = [None, "", " \n", "one", "one two", "one  two", "a b c d e", "a b c d e f", "a b c d e " * 50, long]
    texts += [" ".join(words[i : i + n]) for i, n in ((0, 200), (20, 200), (0, 12_000), (5_000, 15_000), (150, 400))]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", sketch(F.col("text")).alias("s"))
    x, y = table.alias("x"), table.alias("y")
    a, b = F.col("x.s"), F.col("y.s")
    pairs = x.crossJoin(y).select("x.id", "y.id", resemblance(a, b), containment(a, b), distinct_shingles(a), written(a) == written(b))
    for i, j, near, inside, distinct, equal in pairs.collect():
        p, q = shingles(texts[i]), shingles(texts[j])
        exact = len(p | q) <= KEPT
        assert abs(near - (len(p & q) / len(p | q) if p | q else 1)) <= (1e-9 if exact else 0.12)
        assert abs(inside - (len(p & q) / len(p) if p else 1)) <= (1e-9 if exact else 0.25)
        assert abs(distinct - len(p)) <= (0 if len(p) < KEPT else 0.25 * len(p))
        assert equal == (p == q)


def test_parts_merge_into_the_whole(spark):
    r = random.Random(5)
    rows = [(k, " ".join(str(r.randrange(9)) for _ in range(60))) for k in ("a", "b") for _ in range(40)] + [("c", None), (None, "x y")]
    table = spark.createDataFrame(rows, "part string, text string").withColumn("sketch", sketch(F.col("text")))
    got = {row["part"]: row["sketch"] for row in merged(table, ["part"]).collect()}
    each = {}
    for row in table.collect():
        each.setdefault(row["part"], set()).update(row["sketch"])
    assert got == {part: sorted(hashes)[:KEPT] for part, hashes in each.items()}
    assert merged(table.where("false"), ["part"]).collect() == []
