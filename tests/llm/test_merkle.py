"""The dataset manifest against a plain construction of the same tree, one node after another."""

import hashlib
from functools import cache

from pyspark.sql import functions as F

from urna.llm.merkle import fold, leaf_digest, missing_nodes, paths, shared_runs, verify, write_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@cache
def levels(digests):
    """All levels of the tree over ``digests``, bottom up."""
    if len(digests) == 1:
        return [digests]
    return [digests, *levels(tuple(sha(*digests[i : i + 8]) for i in range(0, len(digests), 8)))]


def climb(digests, at):
    """Root of ``digests`` and the siblings of the node ``at``, bottom up."""
    siblings = []
    *lower, top = levels(tuple(digests))
    for level in lower:
        run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(level)))
        siblings += [level[i] for i in run if i != at]
        at //= 8
    return top[0], siblings


def expected(rows):
    parts = {}
    for i, part, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        parts.setdefault(part, []).append((i, leaf))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    subroots = [climb([leaf for _, leaf in parts[p]], 0)[0] for p in names]
    out = []
    for k, p in enumerate(names):
        for at, (i, leaf) in enumerate(parts[p]):
            root, above = climb(subroots, k)
            out.append((i, leaf, subroots[k], root, sha(*climb([x for _, x in parts[p]], at)[1], *above)))
    return out


def test_manifest_equals_a_plain_tree_and_finds_changed_rows(spark):
    sizes = {"en": 5000, "é": 65, "de": 8, "fr": 9, None: 3, "": 1, "x": 64, "y": 1, "z": 2, "=": 1}
    rows = [(i * 10 + k, part, sha(str(part), str(i))) for k, (part, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(0, "en", sha("again")), (0, "en", sha("again")), (None, "x", sha("no id"))]
    digests = spark.createDataFrame(rows, "id bigint, part string, leaf string")
    manifest = write_manifest(digests)
    now = digests.where("id IS NULL OR id <> 20").withColumn("leaf", F.when(F.col("id") % 30 == 10, F.lit("changed")).otherwise(F.col("leaf")))
    now = now.union(spark.createDataFrame([(-5, "en", "new")], digests.schema))
    got = verify(manifest, now).collect()
    key = lambda r: tuple(str(x) for x in r[:5])
    assert sorted((tuple(r[:5]) for r in got if r["id"] != -5), key=key) == sorted(expected(rows), key=key)
    for r in got:
        gone = r["id"] in (20, -5)
        assert (r["folded_root"] is None) == gone
        assert r["verified"] == (not gone and (r["id"] is None or r["id"] % 30 != 10)) == (r["folded_root"] == r["root"] is not None)


def test_a_few_rows_are_proved_with_the_fewest_nodes(spark):
    leaves = [sha(str(i)) for i in range(600)]
    root = climb(leaves, 0)[0]
    known = [3, 4, 599, 70]
    wanted = list(missing_nodes(known, 600))
    # Six others beside 3 and 4, seven beside each of 599 and 70; then the runs above them, each without what is derived.
    assert len(wanted) == len(set(wanted)) == 6 + 7 + 7 + (7 + 7 + 2) + (6 + 1)
    table = spark.createDataFrame([(i, "p", d) for i, d in enumerate(leaves)], "id bigint, part string, leaf string")
    manifest = write_manifest(table)
    for r in paths(manifest.leaves.where(F.col("id").isin(known)), manifest.nodes).collect():
        assert fold(leaves[r["at"]], r["path"]) == root


def test_leaves_tell_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (1, ""), (1, "é")], "a int, b string")
    got = [r[0] for r in rows.select(leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("1:1-"), sha("1:11:-"), sha("1:10:"), sha("1:12:é")]


def test_an_empty_table_has_an_empty_manifest(spark):
    none = spark.createDataFrame([], "id bigint, part string, leaf string")
    assert verify(write_manifest(none), none).collect() == []
    assert shared_runs({0: "a"}, {}, 1) == []
