"""A Merkle tree over a table, with a proof for every row.

Each group of rows has a tree of SHA-256 digests, and the groups' roots form a
tree of their own whose root stands for the whole table. A single row can then
be checked against that root with a few digests and none of the other rows.

Trees are built in blocks of successive nodes, several levels at a time, so no
task holds more than a block. Proofs are made for a whole block at once (an
"octopus" multiproof): the block works out which nodes its rows need that it
cannot derive itself, each only once, fetches them in one join, derives the
nodes that its rows share and reads every row's own proof off them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.staging import staged

#: Levels that one task derives at a time.
HEIGHT = 12
#: Name of the tree over the groups' roots; groups' own trees are named otherwise.
TOP = "/"

_NODES = "tree string, level int, at bigint, width bigint, digest string"


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """Digest of a row: every field as its UTF-8 length, a colon and its value, or ``-`` if null."""
    values = (f.cast("string") for f in fields)
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def derive(nodes: dict[int, str], width: int) -> dict[int, str]:
    """The parents that follow from some nodes of a level of ``width`` nodes.

    A last node without a partner has a parent of its own.
    """
    pairs = ((at, nodes[at], nodes.get(at + 1)) for at in nodes if at % 2 == 0)
    return {at // 2: digest(left, right or "") for at, left, right in pairs if right or at + 1 == width}


def missing_nodes(held: list[int], width: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that proofs of the ``held`` leaves need beyond what these give."""
    asked, level, places = [], 0, set(held)
    while width > 1:
        asked += [(level, at ^ 1) for at in sorted(places) if at ^ 1 not in places and at ^ 1 < width]
        places, width, level = {at // 2 for at in places}, -(-width // 2), level + 1
    return asked


def known_levels(held: dict[int, str], fetched: dict[int, dict[int, str]], width: int) -> tuple[list[dict[int, str]], str]:
    """All nodes known on each level below the root, and the root, from leaves and the nodes fetched for them."""
    levels, nodes = [], held
    while width > 1:
        levels.append(nodes | fetched.get(len(levels), {}))
        nodes, width = derive(levels[-1], width), -(-width // 2)
    return levels, nodes[0]


def siblings(levels: list[dict[int, str]], at: int) -> list[tuple[str, str]]:
    """(what goes before, what goes after) a node on its way up, level by level."""
    return [(nodes[place - 1], "") if place % 2 else ("", nodes.get(place + 1, "")) for place, nodes in ((at >> i, n) for i, n in enumerate(levels))]


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place of each row in its tree by ``key``, and ``width``, the rows of the tree.

    Rows are dealt out and sorted by range; a small table of the ranges' sizes says where each begins.
    """
    order = ["tree", "key", "digest"]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ranged = staged(ranged.withColumn("range", F.shiftright("row", 33)), "merkle-leaves")
    tree = Window.partitionBy("tree")
    sizes = ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("tree", "range", (F.col("first") - before).alias("start"), F.sum("rows").over(tree).alias("width"))
    return ranged.join(sizes, ["tree", "range"]).withColumn("at", F.col("row") - F.col("start")).drop("row", "range", "start")


def _built(leaves: DataFrame, height: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, at, width, digest)."""

    def fold(block: pd.DataFrame) -> pd.DataFrame:
        tree, level, width = block.tree.iloc[0], block.level.iloc[0], block.width.iloc[0]
        nodes, rows = dict(zip(block["at"], block.digest, strict=True)), []
        for above in range(level + 1, level + height + 1):
            if width == 1:
                break
            nodes, width = derive(nodes, width), -(-width // 2)
            rows += [(tree, above, at, width, node) for at, node in nodes.items()]
        return pd.DataFrame(rows, columns=["tree", "level", "at", "width", "digest"])

    level, nodes = 0, leaves.select("tree", F.lit(0).alias("level"), "at", "width", "digest")
    built = nodes
    while not (wide := nodes.where((F.col("level") == level) & (F.col("width") > 1))).isEmpty():
        nodes = staged(wide.groupBy("tree", F.shiftright("at", height)).applyInPandas(fold, _NODES), "merkle-nodes")
        built, level = built.union(nodes), level + height
    return built


def _missing(held: Column, width: Column) -> Column:
    @F.pandas_udf("array<struct<level int, at bigint>>")
    def missing(held: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([[{"level": level, "at": at} for level, at in missing_nodes(list(h), w)] for h, w in zip(held, width, strict=True)])

    return missing(held, width)


def _fetched(leaves: DataFrame, nodes: DataFrame, tops: DataFrame, top_nodes: DataFrame) -> DataFrame:
    """For each block of leaves, the nodes its proofs need from elsewhere, in its own tree and in the top tree."""
    blocks = leaves.groupBy("tree", "block").agg(F.collect_list("at").alias("held"), F.first("width").alias("width"))
    tops = tops.select(F.col("key").alias("tree"), F.col("at").alias("top_at"), F.col("width").alias("trees"))
    blocks = staged(blocks.join(tops, "tree"), "merkle-blocks")
    which = ["tree", "block", "top_at", "trees"]
    own = blocks.select(*which, F.col("tree").alias("of"), F.explode_outer(_missing(F.col("held"), F.col("width"))).alias("node"))
    top = blocks.select(*which, F.lit(TOP).alias("of"), F.explode_outer(_missing(F.array("top_at"), F.col("trees"))).alias("node"))
    stored = nodes.union(top_nodes).select(F.col("tree").alias("of"), "level", "at", "digest")
    return own.union(top).select(*which, "of", "node.*").join(stored, ["of", "level", "at"], "left")


def _prove(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Proof and recomputed root of each row of a block."""
    own, top = {}, {}
    for of, level, at, node in fetched.dropna(subset="digest")[["of", "level", "at", "digest"]].itertuples(index=False, name=None):
        (top if of == TOP else own).setdefault(int(level), {})[int(at)] = node
    levels, subroot = known_levels(dict(zip(rows["at"], rows.digest, strict=True)), own, rows.width.iloc[0])
    top_at, trees = fetched[["top_at", "trees"]].iloc[0]
    top_levels, _ = known_levels({top_at: subroot}, top, trees)
    upper, proofs, roots = siblings(top_levels, top_at), [], []
    for at, node in zip(rows["at"], rows.claimed, strict=True):
        path = siblings(levels, at) + upper
        proofs.append(digest(*(before + after for before, after in path)))
        for before, after in path:
            node = digest(before, node, after)
        roots.append(node)
    return pd.DataFrame({"key": rows.key, "leaf": rows.digest, "subroot": subroot, "proof_sha256": proofs, "folded_root": roots})


def merkle_proofs(rows: DataFrame, group: str, key: str, leaf: Column, claimed: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Check every row of a table against the root digest of the whole table.

    ``leaf`` is a row's digest when the tree is built, ``claimed`` the digest
    of what is presented later as that row (by default the same). Leaves of a
    ``group`` stand in the order of ``key``, groups in that of their names in
    UTF-8 bytes; nulls come first in both. Successive pairs of nodes become
    their digest, as does a last node alone, until one is left.

    Returns one row per row: the key column, leaf, subroot (of its group),
    root, proof_sha256 (digest of all siblings from the leaf up), folded_root
    (recomputed from what was claimed and the siblings) and verified (whether
    that is the root). Repeated rows are leaves of their own. An empty table
    gives an empty result. Tasks work on blocks of 2^``height`` leaves.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = staged(_numbered(leaves).withColumn("block", F.shiftright("at", height)), "merkle-places")
    nodes = _built(leaves, height)
    subroots = nodes.where("width = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("key"), "digest")
    tops = staged(_numbered(subroots), "merkle-tops")
    top_nodes = _built(tops, height)
    root = top_nodes.where("width = 1").select("digest").first()

    fetched = staged(_fetched(leaves, nodes, tops, top_nodes), "merkle-fetched")
    result = f"key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string"
    proven = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(_prove, result)
    root = F.lit(root.digest if root else None).cast("string")
    return proven.select(F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
