"""The manifest against trees built level by level in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from reviewlens.llm import merkle
from tests.llm.samples import ODD, documents


def h(text):
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def tree(leaves, fanout):
    """Root and, for each leaf, the siblings on its way there."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
        for proof, place in zip(proofs, at, strict=True):
            proof += [node for k, node in enumerate(runs[place // fanout]) if k != place % fanout]
        at, nodes = [place // fanout for place in at], [h("".join(run)) for run in runs]
    return nodes[0], proofs


def plain(rows, fanout):
    """(leaf, subroot, root, digest of the proof) of each (id, source, text)."""
    leaf = lambda row: h("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))
    held = {}
    for row in rows:
        held.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    order = sorted(held, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: tree([leaf for _, leaf in sorted(held[source])], fanout) for source in order}
    root, above = tree([trees[source][0] for source in order], fanout)
    return sorted((leaf, trees[source][0], root, h("".join(proof + up))) for source, up in zip(order, above, strict=True)
                  for (_, leaf), proof in zip(sorted(held[source]), trees[source][1], strict=True))


def test_equals_trees_built_level_by_level(spark):
    rng = random.Random(13)
    sizes = {None: 1, "": 2, "b": 3, "a": 10, "é": 28, "hot": 150, "z": 29}
    rows = [(i, source, rng.choice([*ODD, f"text {i}"])) for i, source in enumerate(rng.sample([s for s, n in sizes.items() for _ in range(n)], sum(sizes.values())))]
    rows += [(None, "a", "x"), (None, "a", "x"), (5, "hot", None)]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id bigint, source string, text string, tree string, place int")
    for fanout, levels in ((3, 1), (2, 2), (3, 6)):
        found = merkle.build_manifest(docs, ["doc_id", "source", "text"], keep=["place"], fanout=fanout, block_levels=levels)
        got = found.select("leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
        assert sorted(tuple(row)[:4] for row in got) == plain(rows, fanout)
        assert all(row.folded == row.root for row in got)


def test_changed_rows_fail_and_edge_tables(spark):
    docs = documents(spark, ["a\nb", "c", None, ""]).withColumn("found", merkle.leaf_digest("doc_id", F.replace("text", F.lit("\n"), F.lit(""))))
    found = merkle.build_manifest(docs, ["doc_id", "text"], keep=["found"]).select(
        "doc_id", (merkle.fold_proof(F.col("found"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert dict(found) == {0: False, 1: True, 2: True, 3: True}
    assert merkle.build_manifest(documents(spark, []), ["text"]).count() == 0
    lone = merkle.build_manifest(documents(spark, ["x"]), ["text"]).first()
    assert lone.leaf == lone.subroot == lone.root == h("1:x") and lone.proof == []
