"""Merkle proofs against a tree built in one piece."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tallyloom.llm import queries as Q
from tallyloom.llm.merkle import merkle_proofs, missing_nodes, record_digest


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _proven(rows):
    """{key: (leaf, subroot, root, proof_sha256, folded_root, verified)} for rows of (group, key, leaf, claimed)."""
    groups = defaultdict(list)
    for group, key, leaf, claimed in rows:
        groups[group].append((key, leaf, claimed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([leaf for _, leaf, _ in sorted(groups[g])]) for g in names}
    top = _levels([trees[g][-1][0] for g in names])
    for place, group in enumerate(names):
        for i, (key, leaf, node) in enumerate(sorted(groups[group])):
            proof = []
            for levels, at in ((trees[group], i), (top, place)):
                for nodes in levels[:-1]:
                    run = nodes[at // 2 * 2 : at // 2 * 2 + 2]
                    proof += run[: at % 2] + run[at % 2 + 1 :]
                    run[at % 2] = node
                    node, at = _h(*run), at // 2
            yield key, leaf, trees[group][-1][0], top[-1][0], _h(*proof), node, node == top[-1][0]


def test_every_document_is_checked(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    rows = []
    for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect():
        added = zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        before, after = (_leaf(r.doc_id, r.source, r.lang, n, r.text) for n in (r.n_chars, r.n_chars if r.n_chars is None else r.n_chars + added))
        rows.append((r.lang, r.doc_id, before, after))
    assert {tuple(r) for r in Q.manifest_proofs(spark, sf_dir).collect()} == set(_proven(rows))


def test_trees_of_any_width_and_several_blocks(spark):
    rows = [(group, 1000 * n + i, "ok" if i % 3 else None) for n, (group, width) in enumerate([(None, 1), ("", 2), ("/", 7), ("é", 8), ("z", 65), ("Z", 33)]) for i in range(width)]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows], "g string, k int, v string, at int, digest string").repartition(5)
    claimed = F.when(F.col("k") % 5 == 0, record_digest(F.lit("other"))).otherwise(record_digest(F.col("k"), F.col("v")))
    got = merkle_proofs(table, "g", "k", record_digest(F.col("k"), F.col("v")), claimed, height=2)
    want = [(g, k, _leaf(k, v), _leaf("other") if k % 5 == 0 else _leaf(k, v)) for g, k, v in rows]
    assert {tuple(r) for r in got.collect()} == set(_proven(want))


def test_repeated_rows_null_keys_and_no_rows(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, None)], "g string, k int")
    got = merkle_proofs(table, "g", "k", record_digest(F.col("k"))).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert merkle_proofs(table.limit(0), "g", "k", record_digest(F.col("k"))).count() == 0


def test_a_group_of_leaves_needs_each_missing_node_once():
    assert missing_nodes([0, 1, 2], 8) == [(0, 3), (2, 1)]
    assert missing_nodes([4], 5) == [(2, 0)]
    assert missing_nodes([0], 1) == []
