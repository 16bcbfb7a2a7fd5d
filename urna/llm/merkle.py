"""A Merkle manifest of a dataset, and proofs of its rows in bulk.

Every row is a leaf.  The leaves of one part of the data, such as a language,
form a tree in ascending id order in which up to eight consecutive nodes
become one.  The roots of all parts form one more tree, whose root stands for
the whole dataset.

Rows are proved in blocks of up to 4,096 neighbouring leaves.  A block lists the
nodes that it cannot derive from its own leaves, each once (an octopus
multiproof), fetches them together, derives all shared nodes above its leaves
and only then spells out the proof of each leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urna.llm.positions import numbered
from urna.llm.store import stored

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT**BLOCK_LEVELS

_PATH = "array<struct<own: int, run: array<string>>>"
_NODES = "tree string, level int, at bigint, size bigint, digest string"
#: The name of the tree over the roots of all parts; names of parts start with "-" or "=".
_TOP = ""


def digest_of(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _above(size: int) -> int:
    return -(-size // FAN_OUT)


def missing_nodes(known: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the ``known`` leaves of a tree, give its root."""
    known, level = set(known), 0
    while size > 1:
        parents = {k // FAN_OUT for k in known}
        for p in sorted(parents):
            yield from ((level, at) for at in range(p * FAN_OUT, min((p + 1) * FAN_OUT, size)) if at not in known)
        known, size, level = parents, _above(size), level + 1


def shared_runs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> list[dict[int, list[str]]]:
    """For each level, the runs of sibling digests over ``leaves``, by the place of their parent."""
    levels, known = [], leaves
    while size > 1:
        runs = {}
        for p in {k // FAN_OUT for k in known}:
            places = range(p * FAN_OUT, min((p + 1) * FAN_OUT, size))
            runs[p] = [known[at] if at in known else fetched[len(levels), at] for at in places]
        levels.append(runs)
        known, size = {p: digest_of(run) for p, run in runs.items()}, _above(size)
    return levels


def path_of(at: int, levels: list[dict[int, list[str]]]) -> list[tuple[int, list[str]]]:
    """The proof of one leaf: at each level its own place in the run, and the run."""
    path = []
    for runs in levels:
        path.append((at % FAN_OUT, runs[at // FAN_OUT]))
        at //= FAN_OUT
    return path


def fold(digest: str, path: Iterable[tuple[int, list[str]]]) -> str:
    """The root that ``digest`` leads to with the siblings of ``path``."""
    for own, run in path:
        digest = digest_of([*run[:own], digest, *run[own + 1 :]])
    return digest


@dataclass
class Manifest:
    """The stored trees of a dataset."""

    leaves: DataFrame  # id, tree, at, size (leaves in the tree), leaf
    nodes: DataFrame  # tree, level, at, size (nodes on the level), digest; level 0 holds the leaves
    trees: DataFrame  # tree, subroot, root, path (from the subroot to the root)


def _raise(table: pa.Table) -> pa.Table:
    """All nodes above one block of neighbours, up to the block's own top."""
    table = table.sort_by("at")
    tree, level, size = (table.column(c)[0].as_py() for c in ("tree", "level", "size"))
    first, digests, rows = table.column("at")[0].as_py(), table.column("digest").to_pylist(), []
    for step in range(1, BLOCK_LEVELS + 1):
        if size == 1:
            break
        digests = [digest_of(digests[i : i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)]
        first, size = first // FAN_OUT, _above(size)
        rows += [(tree, level + step, first + i, size, d) for i, d in enumerate(digests)]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["tree", "level", "at", "size", "digest"])


def _grown(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, at, size, leaf)."""
    lowest = leaves.select("tree", F.lit(0).alias("level"), "at", "size", F.col("leaf").alias("digest"))
    nodes, level = lowest, 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = lowest.where("size > 1").groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        raised = stored(blocks.applyInArrow(_raise, _NODES), "nodes")
        nodes, level, largest = nodes.union(raised), level + BLOCK_LEVELS, -(-largest // BLOCK)
        lowest = raised.where(F.col("level") == level)
    return nodes


def _missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found = list(missing_nodes(row["known"], row["size"]))
            if found:
                level, at = zip(*found)
                columns = [pa.array([row["tree"]] * len(at)), pa.array([row["block"]] * len(at)), pa.array(level, pa.int32()), pa.array(at)]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "block", "level", "at"])


def _blocks(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row for each block of ``rows``: tree, block, and the nodes fetched for it."""
    blocks = rows.groupBy("tree", "block").agg(F.collect_list("at").alias("known"), F.first("size").alias("size"))
    missing = blocks.mapInArrow(_missing, "tree string, block bigint, level int, at bigint")
    fetched = missing.join(nodes.drop("size"), ["tree", "level", "at"]).groupBy("tree", "block")
    fetched = fetched.agg(F.collect_list(F.struct("level", "at", "digest")).alias("fetched"))
    return stored(blocks.select("tree", "block").join(fetched, ["tree", "block"], "left"), "blocks")


def _levels(rows: pa.Table, block: pa.Table) -> list[dict[int, list[str]]]:
    leaves = dict(zip(rows.column("at").to_pylist(), rows.column("leaf").to_pylist()))
    fetched = {(n["level"], n["at"]): n["digest"] for n in block.column("fetched")[0].as_py() or []}
    return shared_runs(leaves, fetched, rows.column("size")[0].as_py())


def _spell_out(rows: pa.Table, block: pa.Table) -> pa.Table:
    levels = _levels(rows, block)
    paths = [[{"own": own, "run": run} for own, run in path_of(at, levels)] for at in rows.column("at").to_pylist()]
    kind = pa.list_(pa.struct([("own", pa.int32()), ("run", pa.list_(pa.string()))]))
    return pa.table([rows.column("tree"), rows.column("at"), pa.array(paths, kind)], names=["tree", "at", "path"])


def _in_blocks(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.floor(F.col("at") / BLOCK))


def paths(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """tree, at and path: the proof of each of ``rows`` (tree, at, size, leaf) up to the root of its tree."""
    rows = _in_blocks(rows.select("tree", "at", "size", "leaf"))
    both = rows.groupBy("tree", "block").cogroup(_blocks(rows, nodes).groupBy("tree", "block"))
    return both.applyInArrow(_spell_out, f"tree string, at bigint, path {_PATH}")


def write_manifest(digests: DataFrame) -> Manifest:
    """The manifest of ``digests``: id, part and leaf (see ``leaf_digest``) of every row.

    Parts are ordered by their name in bytes, null first.  A part's leaves are
    in ascending id order; a null id comes first, and rows that share an id are
    separate leaves in the order of their digests.  An empty table gives empty trees.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("-"))
    placed = stored(numbered(digests.select("id", tree.alias("tree"), "leaf"), ["tree", "id", "leaf"]), "places")
    sizes = placed.groupBy("tree").agg(F.min("at").alias("_first"), F.count("*").alias("size"))
    leaves = stored(placed.join(sizes, "tree").select("id", "tree", (F.col("at") - F.col("_first")).alias("at"), "size", "leaf"), "leaves")
    nodes = _grown(leaves)

    subroots = stored(nodes.where("size = 1").select(F.col("tree").alias("part"), F.col("digest").alias("leaf")), "subroots")
    top = stored(numbered(subroots, ["part"]).select("part", F.lit(_TOP).alias("tree"), "at", F.lit(subroots.count()).cast("bigint").alias("size"), "leaf"), "top")
    above = _grown(top)
    root = above.where("size = 1").select("tree", F.col("digest").alias("root"))
    trees = top.join(paths(top, above), ["tree", "at"]).join(root, "tree")
    return Manifest(leaves, nodes, stored(trees.select(F.col("part").alias("tree"), F.col("leaf").alias("subroot"), "root", "path"), "trees"))


def _check(rows: pa.Table, block: pa.Table) -> pa.Table:
    levels = _levels(rows, block)
    subroot, root = block.column("subroot")[0].as_py(), block.column("root")[0].as_py()
    above = [(step["own"], step["run"]) for step in block.column("path")[0].as_py()]
    siblings, folded = [], []
    for at, claimed in zip(rows.column("at").to_pylist(), rows.column("claimed").to_pylist()):
        path = path_of(at, levels) + above
        siblings.append(digest_of(d for own, run in path for i, d in enumerate(run) if i != own))
        folded.append(None if claimed is None else fold(claimed, path))
    n = rows.num_rows
    columns = [rows.column("id"), rows.column("leaf"), pa.array([subroot] * n), pa.array([root] * n), pa.array(siblings), pa.array(folded, pa.string())]
    return pa.table([*columns, pa.array([f == root for f in folded])], names=_CHECKED)


_CHECKED = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def _copies(df: DataFrame, digest: str) -> DataFrame:
    return df.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy(digest)))


def verify(manifest: Manifest, digests: DataFrame) -> DataFrame:
    """Whether rows are still those of the manifest.

    ``digests`` has the id and leaf of each row as it is now.  One row comes back
    for each leaf: id, leaf, subroot, root, the digest of the proof's siblings from the leaf
    up, the root that the present row leads to, and ``verified`` if that is the manifest's root.
    A leaf whose row is gone has no folded root and is not verified.  A row that the
    manifest lacks comes back with its id and ``verified`` false alone.  Rows that share an id
    are matched in the order of their digests.
    """
    now = _copies(digests.select("id", F.col("leaf").alias("claimed")), "claimed")
    then = _copies(manifest.leaves, "leaf")
    same = then["id"].eqNullSafe(now["id"]) & (then["copy"] == now["copy"])
    rows = then.join(now, same, "full").select(F.coalesce(then["id"], now["id"]).alias("id"), "tree", "at", "size", "leaf", "claimed")
    rows = stored(_in_blocks(rows), "claims")
    known = rows.where("tree IS NOT NULL")
    blocks = _blocks(known, manifest.nodes).join(manifest.trees, "tree")
    checked = known.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _check, f"id {dict(rows.dtypes)['id']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
    return checked.unionByName(rows.where("tree IS NULL").select("id", F.lit(False).alias("verified")), allowMissingColumns=True)
