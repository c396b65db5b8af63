"""Merkle manifest of a data set: one hash for all documents and a short proof for each.

Documents are leaves, ordered by id within their language.  The tree of a language is cut into
aligned subtrees of nine levels; each is one row that holds its nodes in van Emde Boas
order: the top half of the levels first, then every subtree below it, each laid out the same way.
Address arithmetic finds a node, when a subtree is built and when siblings are read, so both touch
few places in memory.  The roots of the subtrees are the leaves of the next tier, up to one root
per language, and the languages' roots form a last tree of the same kind.

Documents are dealt by language and id, never by language alone, so a dominant language is spread
over all tasks, and no task holds more than one subtree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonledger.llm.batches import map_batches, stage
from cartonledger.session import ship_package

LEVELS = 9  # of nodes in a stored subtree, so it has 256 leaves

# Columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

# A stored subtree: its number among the ``blocks`` of its tree and tier, what its leaves stand for, its nodes.
BLOCK = "tree string, block long, blocks long, members array<string>, presented array<string>, nodes binary, root string"


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """SHA-256 over the covered columns, each as its UTF-8 length, ``:`` and value, or ``-`` if null.

    ``columns`` gives expressions to use instead of columns of the same name.
    """
    values = [(columns or {}).get(name, F.col(name)).cast("string") for name in COVERED]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def joined(*digests: str) -> str:
    """Digest of a node from those below it."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each depth from the root, the van Emde Boas address of every node at it."""
    found = []
    for depth in range(levels):
        node, address = np.arange(1 << depth), np.zeros(1 << depth, np.int64)
        below, height = depth, levels
        while height > 1:
            top = height // 2
            if below < top:
                height = top
            else:  # skip the top half and the subtrees to the left
                below, height = below - top, height - top
                address += (1 << top) - 1 + (node >> below) * ((1 << height) - 1)
                node = node & ((1 << below) - 1)
        found.append(address)
    return found


def build_subtree(leaves: list[str], levels: int) -> np.ndarray:
    """Digests of a subtree in van Emde Boas order; places without a node are empty."""
    nodes = np.zeros((1 << levels) - 1, "S64")
    at = addresses(levels)
    nodes[at[-1][:len(leaves)]] = leaves
    for depth in range(levels - 2, -1, -1):
        below = nodes[at[depth + 1]].tolist()
        count = -(-len(leaves) >> (levels - 1 - depth))
        nodes[at[depth][:count]] = [hashlib.sha256(below[2 * i] + below[2 * i + 1]).hexdigest()
                                    for i in range(count)]
    return nodes


def steps_to_root(nodes: np.ndarray, count: int) -> list[list[str]]:
    """For each leaf the way up: ``<`` or ``>`` and the sibling on that side, or ``=`` without one."""
    levels = len(nodes).bit_length()
    at, leaf, steps = addresses(levels), np.arange(count), []
    for depth in range(levels - 1, 0, -1):
        node = leaf >> (levels - 1 - depth)
        siblings = nodes[at[depth][node ^ 1]].astype(str).tolist()
        steps.append([("<" if side else ">") + digest if digest else "="
                      for side, digest in zip((node & 1).tolist(), siblings, strict=True)])
    return [list(way) for way in zip(*steps, strict=True)] if steps else [[] for _ in range(count)]


def climb(digest: str, steps: list[str]) -> str:
    """The root that a leaf's digest and its steps lead to."""
    for step in steps:
        digest = (joined(digest) if step == "=" else
                  joined(step[1:], digest) if step[0] == "<" else joined(digest, step[1:]))
    return digest


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` in the leaf's ``tree`` from 0, in the given order, and the tree's ``size``.

    A global sort by ranges numbers the rows of each range; the counts of the ranges, a few rows
    per range, then give the rows before it.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stage(ranged.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    rows = rows.withColumn("range", F.shiftright("row", 33))
    per_tree = Window.partitionBy("tree")
    before = F.sum("rows").over(per_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = (rows.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
              .select("tree", "range", "first", F.coalesce(before, F.lit(0)).alias("before"),
                      F.sum("rows").over(per_tree).alias("size")))
    return (rows.join(ranges, ["tree", "range"])
            .withColumn("position", F.col("row") - F.col("first") + F.col("before"))
            .drop("row", "range", "first", "before"))


def build_tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Stored subtrees of every tree, from the leaves up.

    ``leaves``: ``tree``, ``position``, ``size`` of the tree, ``digest``, the ``member`` it stands
    for and the digest ``presented`` for checking, if another.
    """
    ship_package(leaves.sparkSession)
    width = 1 << (levels - 1)

    def subtree(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        size = int(rows["size"].iloc[0])
        height = min(levels, 1 + (size - 1).bit_length())
        nodes = build_subtree(rows["digest"].tolist(), height)
        return pd.DataFrame([{
            "tree": rows["tree"].iloc[0], "block": rows["block"].iloc[0], "blocks": -(-size // width),
            "members": rows["member"].tolist(), "presented": rows["presented"].tolist(),
            "nodes": nodes.tobytes(), "root": nodes[addresses(height)[0][0]].decode()}])

    tiers = []
    while True:
        blocks = (leaves.withColumn("block", F.floor(F.col("position") / width)).groupBy("tree", "block")
                  .applyInPandas(subtree, BLOCK))
        tiers.append(stage(blocks, "manifest-subtrees"))
        above = tiers[-1].where("blocks > 1")
        if above.isEmpty():
            return tiers
        leaves = above.select("tree", F.col("block").alias("position"), F.col("blocks").alias("size"),
                              F.col("root").alias("digest"), F.col("block").cast("string").alias("member"),
                              F.lit(None).cast("string").alias("presented"))


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    tops = [blocks.where("blocks = 1").select("tree", F.col("root").alias("digest")) for blocks in tiers]
    return reduce(DataFrame.unionByName, tops)


def with_steps_above(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The subtrees of the lowest tier with ``above``: the steps from their root to the very top.

    ``above`` (``tree``, ``above``, ``subroot``, ``top``) has the steps that follow each tree's own root.
    """
    lower = None
    for blocks in reversed(tiers):
        tops = blocks.where("blocks = 1").select("tree", "block").join(above, "tree")
        steps = tops if lower is None else tops.unionByName(lower)
        found = blocks.join(steps, ["tree", "block"])
        # Members of a tier are the subtrees of the tier below.
        lower = _members_with_steps(found).withColumn("block", F.col("member").cast("long")).drop("member")
    return found


def _members_with_steps(blocks: DataFrame) -> DataFrame:
    """One row per member of the subtrees, with its whole way up as ``above``."""
    def start():
        def work(trees, members, nodes, above, subroots, tops):
            rows = [(tree, member, steps + more, subroot, top)
                    for tree, names, packed, more, subroot, top
                    in zip(trees, members, nodes, above, subroots, tops, strict=True)
                    for member, steps in zip(names, steps_to_root(np.frombuffer(packed, "S64"), len(names)),
                                             strict=True)]
            return list(zip(*rows, strict=True)) or [[]] * 5
        return work

    return map_batches(blocks.select("tree", "members", "nodes", "above", "subroot", "top"), start,
                       "tree string, member string, above array<string>, subroot string, top string")


PROVED = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
          "folded_root string, verified boolean")


def prove_documents(documents: DataFrame, presented: dict[str, Column] | None = None,
                    with_steps: bool = False, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``documents`` and check every row as presented against its root.

    ``presented`` gives expressions for columns whose values are to be checked instead of the
    stored ones.  One row per document: ``doc_id``, ``leaf``, ``subroot`` of its language, ``root``,
    ``proof_sha256`` (over the sibling digests from the leaf up), ``folded_root`` (from the
    presented leaf and those siblings), ``verified`` (whether it is the root) and, when asked for,
    the ``steps`` themselves.  ``levels`` is the height of a stored subtree.

    A null language has a tree of its own.  Null ids come before others, and of rows with one id
    the smaller digest comes first.  An empty table gives no rows; columns that the leaf doesn't
    cover are ignored.
    """
    changed = F.lit(False)
    for name, value in (presented or {}).items():
        changed = changed | ~value.cast("string").eqNullSafe(F.col(name).cast("string"))
    # The key of a tree sorts like its language, null first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = stage(documents.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"),
                                    F.when(changed, leaf_digest(presented)).alias("presented")), "manifest-digests")
    leaves = placed(leaves, ["doc_id", "digest"]).withColumn("member", F.col("doc_id").cast("string"))
    languages = build_tiers(leaves.drop("doc_id"), levels)

    roots = placed(tree_roots(languages).select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest",
                                                F.lit(None).cast("string").alias("presented")), ["member"])
    whole = build_tiers(roots, levels)
    top = tree_roots(whole).select("tree", F.array().cast("array<string>").alias("above"),
                                   F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("top"))
    above = (_members_with_steps(with_steps_above(whole, top)).drop("tree", "subroot")
             .withColumnRenamed("member", "tree")
             .join(tree_roots(languages).withColumnRenamed("digest", "subroot"), "tree"))

    def start():
        def work(*columns):
            rows = [row for block in zip(*columns, strict=True) for row in _proofs(*block, with_steps)]
            return list(zip(*rows, strict=True)) or [[]] * (8 if with_steps else 7)
        return work

    blocks = with_steps_above(languages, above)
    return map_batches(blocks.select("members", "presented", "nodes", "above", "subroot", "top"), start,
                       PROVED + (", steps array<string>" if with_steps else ""))


def _proofs(members: list, presented: list, packed: bytes, above: list[str], subroot: str, top: str,
            with_steps: bool) -> Iterator[tuple]:
    """The result rows of one subtree's documents."""
    nodes = np.frombuffer(packed, "S64")
    leaves = nodes[addresses(len(nodes).bit_length())[-1][:len(members)]].astype(str).tolist()
    for member, leaf, shown, steps in zip(members, leaves, presented, steps_to_root(nodes, len(members)), strict=True):
        steps = steps + above
        folded = climb(shown or leaf, steps)
        row = (None if member is None else int(member), leaf, subroot, top,
               joined(*(step[1:] for step in steps)), folded, folded == top)
        yield (*row, steps) if with_steps else row
