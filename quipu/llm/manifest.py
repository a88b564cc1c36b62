"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

Rows are leaves, in order of their id, of one tree per source; the sources' trees
are leaves of the tree that gives the dataset's root.  Up to three neighbouring
nodes have one parent.

A tree is built in blocks.  A row's rank in its source is a block number and a few
digits of base three.  Grouping by all digits but the last joins three siblings
into a struct that keeps its children; grouping by fewer digits joins these, and so
on up to one nested struct per block, without another shuffle.  The blocks are the
leaves of the next blocks.  On the way back each nested struct is unfolded into its
leaves' proofs, so no row is ever joined with the nodes above it one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.llm.ranks import ranked
from quipu.llm.staging import Staging

#: Neighbouring nodes under one parent, and levels of the tree inside one block (3^6 = 729 leaves).
FANOUT, BLOCK_LEVELS = 3, 6
BLOCK = FANOUT**BLOCK_LEVELS

#: The siblings of a node and its ancestors, from the leaf up: digests to the left and to the right, concatenated.
PROOF = "array<struct<left: string, right: string>>"
_ABOVE = f"struct<subroot: string, root: string, proof: {PROOF}>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values that are told apart: NULL is ``-``, others are preceded by their number of bytes and a colon."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Join the nodes ``tree, rank, members, digest, item`` of each block: the block's number is its ``rank`` among ``members`` blocks.

    ``height`` is the number of levels with siblings to join: trees of fewer
    leaves than a block end earlier.
    """
    height = F.size(F.filter(F.array(*[F.lit(FANOUT**level) for level in range(BLOCK_LEVELS)]), lambda leaves: leaves < F.col("members")))
    digits = [F.expr(f"rank div {FANOUT**level} % {FANOUT}").alias(f"digit{level}") for level in range(BLOCK_LEVELS)]
    node = F.struct("digest", "item").alias("node")
    rolled = nodes.select("tree", F.expr(f"rank div {BLOCK}").alias("block"), "members", height.alias("height"), *digits, node).repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        left = [f"digit{upper}" for upper in range(level + 1, BLOCK_LEVELS)]
        children = F.sort_array(F.collect_list(F.struct(f"digit{level}", "node")))
        rolled = rolled.groupBy("tree", "block", "members", "height", *left).agg(F.transform(children, lambda c: c["node"]).alias("children"))
        joined = F.sha2(F.array_join(F.col("children.digest"), ""), 256)
        digest = F.when(F.col("height") > level, joined).otherwise(F.col("children")[0]["digest"])
        rolled = rolled.select("tree", "block", "members", "height", *left, F.struct(digest.alias("digest"), "children").alias("node"))
    members = F.expr(f"(members + {BLOCK - 1}) div {BLOCK}")
    return rolled.select("tree", F.col("block").alias("rank"), members.alias("members"), "node.digest", "height", "node")


def _grown(nodes: DataFrame, stage: Staging, name: str) -> list[DataFrame]:
    """Blocks of the nodes, blocks of these blocks and so on, up to one block per tree."""
    most = nodes.agg(F.max("members")).first()[0] or 0
    floors = []
    while not floors or most > 1:
        floors.append(stage.write(_blocks(nodes), f"{name}{len(floors)}"))
        nodes = floors[-1].select("tree", "rank", "members", "digest", F.col("rank").alias("item"))
        most = -(-most // BLOCK)
    return floors


def _unfolded(node: Column, height: Column, level: int = BLOCK_LEVELS) -> Column:
    """The leaves below a nested node, each with its ``item``, ``digest`` and ``proof`` up to this node."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), F.array().cast(PROOF).alias("proof")))
    children = node["children"]

    def leaves_of(child: Column, at: Column) -> Column:
        digests = children["digest"]
        left, right = F.array_join(F.slice(digests, F.lit(1), at), ""), F.array_join(F.slice(digests, at + 2, F.lit(FANOUT)), "")
        step = F.when(height >= level, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.array().cast(PROOF))
        below = _unfolded(child, height, level - 1)
        return F.transform(below, lambda leaf: F.struct(leaf["item"].alias("item"), leaf["digest"].alias("digest"), F.concat(leaf["proof"], step).alias("proof")))

    return F.flatten(F.transform(children, leaves_of))


def _proved(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand ``above``, the struct of roots and proof of each ``tree`` and ``rank``, down to the leaves: ``tree, leaf, above``."""
    for blocks in reversed(floors):
        # A block and what lies above it meet by grouping: one row of each kind per block.
        both = blocks.select("tree", "rank", "height", "node", F.lit(None).cast(_ABOVE).alias("above"))
        both = both.unionByName(above.select("tree", "rank", "above"), allowMissingColumns=True)
        met = both.groupBy("tree", "rank").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("height", "node", "above")])
        leaves = met.select("tree", "above", F.explode(_unfolded(F.col("node"), F.col("height"))).alias("leaf"))
        proof = F.concat("leaf.proof", "above.proof").alias("proof")
        above = leaves.select("tree", F.col("leaf.item").alias("rank"), "leaf", F.struct("above.subroot", "above.root", proof).alias("above"))
    return above.select("tree", "leaf", "above")


def manifest(docs: DataFrame, id_col: str, source_col: str, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """``id_col``, the columns to ``carry``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    The leaf covers ``columns``.  A NULL source is a source, the first; a NULL id
    comes before others and rows that share an id are ordered by their digests.
    No rows give no manifest.
    """
    stage = Staging(docs.sparkSession, "manifest")
    item = F.struct(F.col(id_col).alias("id"), F.struct(F.lit(0), *carry).alias("carried"))
    leaves = docs.select(F.col(source_col).cast("string").alias("tree"), item.alias("item"), leaf_digest(*[F.col(c) for c in columns]).alias("digest"))
    floors = _grown(ranked(leaves, "tree", [F.col("item.id"), F.col("digest")], stage), stage, "rows")
    subroots = floors[-1].select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("source")).alias("item"), "digest")
    top = _grown(ranked(subroots, "tree", [F.asc_nulls_first("item.source")], stage), stage, "sources")
    root = F.struct(F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    sources = _proved(top, top[-1].select("tree", "rank", root.alias("above")))
    above = F.struct(F.col("leaf.digest").alias("subroot"), F.col("above.root").alias("root"), F.col("above.proof").alias("proof"))
    listed = _proved(floors, sources.select(F.col("leaf.item.source").alias("tree"), F.lit(0).cast("long").alias("rank"), above.alias("above")))
    carried = [F.col(f"leaf.item.carried.`{c}`") for c in carry]
    return listed.select(F.col("leaf.item.id").alias(id_col), *carried, F.col("leaf.digest").alias("leaf"), "above.subroot", "above.root", "above.proof")
