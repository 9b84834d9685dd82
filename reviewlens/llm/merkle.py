"""A Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

The rows of a source are the leaves of its tree, and the roots of the sources are the leaves of a
tree above them. Leaves are cut into blocks of ``fanout ** block_levels``, each of which one task
hashes up to its own root. Above them the blocks exchange roots like a butterfly network: in each
round a block meets the blocks that stand at its place in the neighbouring subtrees, and all of them
hash the common parent. So every block ends up with the siblings on its way to the top, and nothing has
to be handed down again.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.places import with_places
from reviewlens.session import stored


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or a hyphen for null."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf to the root and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def siblings(run: Column, place: Column) -> Column:
    """The digests of a run of nodes that stand left and right of the node at ``place`` (from 0), joined."""
    return F.struct(F.array_join(F.slice(run, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(run, place + 2, F.size(run)), "").alias("right"))


def run_starts(nodes: Column, fanout: int) -> Column:
    """Where each run of a level starts, from 1; the level has at least one node."""
    return F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))


def parent(nodes: Column, fanout: int, start: Column) -> Column:
    return digest(F.array_join(F.slice(nodes, start, F.lit(fanout)), ""))


def block_trees(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(tree, block, blocks, rows, node): blocks of leaves with their proofs as far as the block's root ``node``.

    ``leaves`` has ``tree``, ``place``, ``members``, ``leaf`` and a struct ``row``. In a tree of one block the
    levels end where a single node remains.
    """
    size = fanout ** levels
    grouped = (leaves.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
               .agg(F.first("members").alias("members"), F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("held"))
               .select("tree", "block", F.ceil(F.col("members") / size).alias("blocks"), F.col("held.row").alias("rows"), F.col("held.leaf").alias("level0")))
    for level in range(levels):
        nodes = F.col(f"level{level}")
        parents = F.transform(run_starts(nodes, fanout), functools.partial(parent, nodes, fanout))
        grouped = grouped.withColumn(f"level{level + 1}", F.when((F.size(nodes) > 1) | (F.col("blocks") > 1), parents).otherwise(nodes))
    grouped = stored(grouped, "block-levels")

    def proof(i: Column) -> Column:
        steps = []
        for level in range(levels):
            nodes, place = F.col(f"level{level}"), F.floor(i / fanout ** level).cast("int")
            run = F.slice(nodes, F.floor(place / fanout).cast("int") * fanout + 1, F.lit(fanout))
            steps.append(F.when((F.size(nodes) > 1) | (F.col("blocks") > 1), siblings(run, place % fanout)))
        return F.filter(F.array(*steps), lambda step: step.isNotNull())

    return grouped.select("tree", "block", "blocks", F.transform(F.sequence(F.lit(0), F.size("rows") - 1), lambda i: F.struct(
        F.get("rows", i).alias("row"), F.get("level0", i).alias("leaf"), proof(i).alias("proof"))).alias("rows"),
        F.get(f"level{levels}", F.lit(0)).alias("node"))


def exchange(blocks: DataFrame, fanout: int, reach: int) -> DataFrame:
    """One butterfly round over subtrees of ``reach`` blocks: the parent ``node`` of each block, and its siblings added to ``path``.

    A block's partners stand at the same place in the other subtrees of the run. The last subtree of a
    tree may be shorter; its blocks then stand in for the missing ones. Trees with one
    node left stay as they are.
    """
    lane, subtree = F.col("block") % reach, F.floor(F.col("block") / reach)
    width = F.least(F.lit(reach), F.col("blocks") - subtree * reach)  # blocks in the own subtree
    lanes = F.when(subtree % fanout > 0, F.sequence(lane, F.lit(reach - 1), width)).otherwise(F.array(lane))
    sent = (blocks.where(F.col("blocks") > reach)
            .select("tree", "blocks", "node", "block", "path", lane.alias("own"), (subtree % fanout).alias("digit"), F.floor(subtree / fanout).alias("run"), F.explode(lanes).alias("lane"))
            .withColumn("is_own", F.col("lane") == F.col("own")))
    met = (sent.groupBy("tree", "run", "lane")
           .agg(F.sort_array(F.collect_list(F.struct("digit", "node", "is_own", "block", "blocks", "path"))).alias("members"))
           .withColumn("nodes", F.col("members.node")))
    moved = (met.select("tree", "nodes", F.explode("members").alias("member")).where("member.is_own")
             .select("tree", "member.block", "member.blocks", digest(F.array_join("nodes", "")).alias("node"),
                     F.concat("member.path", F.array(siblings(F.col("nodes"), F.col("member.digit").cast("int")))).alias("path")))
    return moved.unionByName(blocks.where(F.col("blocks") <= reach))


def prove(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(tree, root, rows): the root of every tree, and blocks of its rows with their proofs; ``rows`` holds row, leaf and proof.

    ``leaves`` is as for ``block_trees``.
    """
    local = stored(block_trees(leaves, fanout, levels), "blocks")
    most = local.agg(F.max("blocks")).first()[0] or 0
    upper, reach = local.select("tree", "block", "blocks", "node", F.array().cast("array<struct<left: string, right: string>>").alias("path")), 1
    while reach < most:
        upper = exchange(upper, fanout, reach)
        reach *= fanout
    upper = stored(upper, "upper-proofs").select(F.col("tree").alias("of"), F.col("block").alias("at"), F.col("node").alias("root"), "path")
    return (local.join(upper, local["tree"].eqNullSafe(upper["of"]) & (local["block"] == upper["at"]))
            .select("tree", "block", "root", "path", "rows"))


def build_manifest(docs: DataFrame, fields: list[str], *, id_col: str = "doc_id", source_col: str = "source", keep: list[str] | None = None,
                   fanout: int = 3, block_levels: int = 6) -> DataFrame:
    """Leaf digest, roots and proof of every row of ``docs``.

    A leaf covers ``fields`` in this order. The leaves of a source ascend by id (null first), then by digest.
    While a level has several nodes, each run of ``fanout`` nodes has a parent; the last run may be shorter.
    Sources ascend by their bytes, null first. Returns the id column, the columns ``keep``, ``leaf``, ``subroot`` (of the
    source), ``root`` and ``proof``: for each level up to the root the sibling digests ``left`` and ``right``, each joined.
    ``fold_proof`` gives the root again. Null fields differ from empty ones; repeated rows are leaves of their own; an empty
    table gives no rows.
    """
    rows = docs.select(F.col(source_col).alias("tree"), F.col(id_col).alias("id"), leaf_digest(*fields).alias("leaf"),
                       F.struct(F.col(id_col), *(keep or [])).alias("row"))
    sources = stored(prove(with_places(rows, "tree", ["id", "leaf"]), fanout, block_levels), "source-proofs")
    roots = sources.where("block = 0").select(F.lit(0).alias("tree"), F.col("root").alias("leaf"), F.struct("tree").alias("row"), F.col("tree").alias("source"))
    top = (prove(with_places(roots, "tree", ["source"]), fanout, block_levels).select("root", "path", F.explode("rows").alias("source"))
           .select(F.col("source.row.tree").alias("source"), F.col("root").alias("top"), F.concat("source.proof", "path").alias("above")))
    joined = sources.join(top, sources["tree"].eqNullSafe(top["source"]))
    return (joined.select("root", "top", F.concat("path", "above").alias("path"), F.explode("rows").alias("found"))
            .select("found.row.*", "found.leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("found.proof", "path").alias("proof")))
