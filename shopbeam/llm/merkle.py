"""A hash tree over a table of documents, to prove that a delivered text is the recorded one.

Every document is a leaf. The leaves of one source, by ascending doc_id, form
a tree in which 16 neighbours share a parent; the roots of all sources form
another such tree, whose root stands for the whole table. A document is
checked by folding its leaf with its siblings on the way up to that root.

Trees are cut into blocks: aligned subtrees of up to 4096 leaves, and again
blocks over the roots of blocks. A block keeps its digests in one byte string
in van Emde Boas order: the upper half of its levels first, then each subtree
below it, every part laid out the same way. Parents and siblings are found by
arithmetic on (level, index), and those of nearby levels lie close together
whatever the size of a memory page.

A source may hold most documents: leaves are ranked by ranges and blocks are
built apart, so no task ever holds more than one block.

Null values are hashed as ``-``, an empty text as a value of length 0. Rows with equal
doc_id are ordered by their digests. Other columns are ignored. An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopbeam.llm.common import staged
from shopbeam.operators.ranks import with_rank

ARITY = 16
# Levels of digests in a block, from its root to its leaves: 4096 leaves.
BLOCK_LEVELS = 4
DIGEST_BYTES = 32
RECORDED = ("doc_id", "source", "lang", "n_chars", "text")

BLOCK = "tree string, block long, leaves long, levels int, nodes binary, root binary"
PATH = "tree string, block long, above array<string>"
CHECKED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each led by its length in bytes so that no two rows hash alike."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[part(v) for v in values]), 256))


def tree_size(levels: int) -> int:
    """Nodes of a complete tree with ``levels`` levels."""
    return (ARITY**levels - 1) // (ARITY - 1)


def address(level: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` of a level (0 is the root's) stand in a complete tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if level < top:
        return address(level, index, top)
    width = ARITY ** (level - top)
    below = address(level - top, index % width, levels - top)
    return tree_size(top) + index // width * tree_size(levels - top) + below


def _level_sizes(leaves: int, levels: int) -> list[int]:
    """Nodes present on each level, root first."""
    sizes = [leaves]
    while len(sizes) < levels:
        sizes.append(-(-sizes[-1] // ARITY))
    return sizes[::-1]


def levels_needed(leaves: int) -> int:
    """Levels of the smallest tree over so many leaves."""
    levels = 1
    while ARITY ** (levels - 1) < leaves:
        levels += 1
    return levels


def build_block(leaves: list[bytes], levels: int) -> np.ndarray:
    """All digests of a block over ``leaves``, in the order that ``address`` gives."""
    nodes = np.zeros((tree_size(levels), DIGEST_BYTES), np.uint8)
    sizes = _level_sizes(len(leaves), levels)
    at = address(levels - 1, np.arange(len(leaves)), levels)
    nodes[at] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, DIGEST_BYTES)
    for level in range(levels - 1, 0, -1):
        text = nodes[at].tobytes().hex().encode()
        run = ARITY * DIGEST_BYTES * 2
        parents = b"".join(hashlib.sha256(text[i : i + run]).digest() for i in range(0, len(text), run))
        at = address(level - 1, np.arange(sizes[level - 1]), levels)
        nodes[at] = np.frombuffer(parents, np.uint8).reshape(-1, DIGEST_BYTES)
    return nodes


class BlockReader:
    """Finds the siblings of a stored block's leaves."""

    def __init__(self, nodes: bytes, leaves: int, levels: int):
        table = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST_BYTES)
        sizes = _level_sizes(leaves, levels)
        # The digests of each level below the root as text, leaves first.
        self._levels = [
            table[address(level, np.arange(sizes[level]), levels)].tobytes().hex() for level in range(levels - 1, 0, -1)
        ]

    def siblings(self, leaf: int) -> list[str]:
        """Digests before and after the leaf in its run, then those of its parent, up to the block's root."""
        found, size = [], DIGEST_BYTES * 2
        for text in self._levels:
            first = leaf // ARITY * ARITY * size
            found += [text[first : leaf * size], text[(leaf + 1) * size : first + ARITY * size]]
            leaf //= ARITY
        return found


def fold(digest: str, siblings: list[str]) -> str:
    """The root that follows from a digest and its siblings."""
    for before, after in zip(siblings[::2], siblings[1::2]):
        digest = hashlib.sha256((before + digest + after).encode()).hexdigest()
    return digest


def _built(block_levels: int):
    block_leaves = ARITY ** (block_levels - 1)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        total = int(rows["total"].iloc[0])
        levels = min(block_levels, levels_needed(total))
        nodes = build_block(list(rows["digest"]), levels)
        return pd.DataFrame({
            "tree": rows["tree"].iloc[:1].values, "block": int(rows["place"].iloc[0]) // block_leaves,
            "leaves": len(rows), "levels": levels, "nodes": [nodes.tobytes()], "root": [nodes[0].tobytes()],
        })

    return build


def _block(block_levels: int) -> Column:
    return F.expr(f"place div {ARITY ** (block_levels - 1)}").alias("block")


def block_layers(items: DataFrame, block_levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Blocks over ``items`` (tree, place, total, digest), then over those blocks' roots, until each tree has one."""
    layers = []
    while True:
        blocks = items.groupBy("tree", _block(block_levels)).applyInPandas(_built(block_levels), BLOCK)
        layers.append(staged(blocks, "hash-blocks"))
        counts = layers[-1].groupBy("tree").agg(F.count(F.lit(1)).alias("total"))
        if not counts.where("total > 1").take(1):
            return layers
        items = layers[-1].join(counts, "tree").select("tree", F.col("block").alias("place"), "total", F.col("root").alias("digest"))


def _paths(block_levels: int):
    """For every leaf of the given blocks its siblings up to the root that the block's own path leads to."""
    def paths(batches):
        for batch in batches:
            for b in batch.itertuples():
                reader = BlockReader(b.nodes, b.leaves, b.levels)
                first = b.block * ARITY ** (block_levels - 1)
                yield pd.DataFrame({
                    "tree": b.tree, "block": range(first, first + b.leaves),
                    "above": [reader.siblings(i) + list(b.above) for i in range(b.leaves)],
                })

    return paths


def block_paths(layers: list[DataFrame], above: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The siblings above every block of the lowest layer, given those above each tree (tree, block 0, above)."""
    for blocks in reversed(layers[1:]):
        above = staged(blocks.join(above, ["tree", "block"]).mapInPandas(_paths(block_levels), PATH), "hash-paths")
    return above


def _checked(block_levels: int):
    def check(leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        b = blocks.iloc[0]
        reader, above = BlockReader(b["nodes"], b["leaves"], b["levels"]), list(b["above"])
        out = []
        for row in leaves.itertuples():
            siblings = reader.siblings(row.place % ARITY ** (block_levels - 1)) + above
            proof = hashlib.sha256("".join(siblings).encode()).hexdigest()
            folded = fold(row.received.hex(), siblings)
            out.append((row.doc_id, row.digest.hex(), b["subroot"], b["root_of_all"], proof, folded))
        # Ids may be null, which a plain integer column can't hold.
        return pd.DataFrame(out, columns=[c.split()[0] for c in CHECKED.split(", ")]).astype({"doc_id": "Int64"})

    return check


def checked(docs: DataFrame, received: Column, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every document's leaf and proof in the tree over ``docs``, and whether ``received``, its delivered text, fits.

    Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (a digest
    of the siblings on the way to the root), folded_root (what the delivered
    text leads to) and verified.
    """
    *head, text = [F.col(c) for c in RECORDED]
    leaves = docs.select(
        "doc_id", "source", leaf_digest(*head, text).alias("digest"), leaf_digest(*head, received).alias("received")
    )
    # Trees are named by their source; the mark tells a missing name from an empty one.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    ranked = with_rank(leaves, [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("received")], ["source"])
    items = staged(ranked.select(tree, (F.col("rank") - 1).alias("place"), "total", "digest", "received", "doc_id"), "hash-leaves")
    layers = block_layers(items.select("tree", "place", "total", "digest"), block_levels)

    sources = with_rank(layers[-1].select("tree", "root"), [F.col("tree")])
    sources = staged(sources.select("tree", "root", (F.col("rank") - 1).alias("place"), "total"), "source-roots")
    names = sources.select(F.lit("").alias("tree"), "place", "total", F.col("root").alias("digest"))
    top = block_layers(names, block_levels)
    summit = top[-1].select("tree", "block", F.array().cast("array<string>").alias("above"))
    over_sources = top[0].join(block_paths(top, summit, block_levels), ["tree", "block"]).mapInPandas(_paths(block_levels), PATH)
    above = over_sources.select(F.col("block").alias("place"), "above").join(sources, "place")
    above = staged(above.select("tree", F.lit(0).cast("long").alias("block"), "above", F.lower(F.hex("root")).alias("subroot")), "source-paths")

    paths = block_paths(layers, above.drop("subroot"), block_levels)
    whole = top[-1].select(F.lit(0).cast("long").alias("place_of_all"), F.lower(F.hex("root")).alias("root_of_all"))
    roots = above.select("tree", "subroot", F.col("block").alias("place_of_all")).join(F.broadcast(whole), "place_of_all")
    blocks = layers[0].drop("root").join(paths, ["tree", "block"]).join(roots, "tree")
    found = (
        items.withColumn("block", _block(block_levels)).groupBy("tree", "block")
        .cogroup(blocks.groupBy("tree", "block")).applyInPandas(_checked(block_levels), CHECKED)
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
