"""A Merkle tree over a dataset, so that any row can be shown to belong to it.

Each row is a leaf: the SHA-256 of its columns. Leaves of one group, in the
order of their ids, form a binary tree, and the roots of all groups form another
one. A row's proof is the list of digests beside its way up to the root; a changed
row no longer leads there.

The trees are built in blocks of neighbouring nodes. A block keeps each of its
levels as one string of concatenated hexadecimal digests. Cutting it every two
digests gives what the level above hashes, and the digests beside a node's way
are substrings as well. The tops of all blocks are the nodes of the next round,
which has a block for every ``BLOCK`` of them, until one block holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.operators.indexing import with_row_number
from loomkit.session import broadcast_if_small, ensure_checkpoint_dir

BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS  # nodes in a block
HEX = 64  # characters in a digest
BROADCAST_BLOCKS = 10_000  # most blocks whose ways to the root are broadcast, about 1 KB each


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in order, each as ``-`` if null, else as the
    number of its UTF-8 bytes, a colon and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v),
                                        F.lit("-")) for v in values)), 256)


def _height(nodes: Column) -> Column:
    """Levels above the bottom one of a tree over so many nodes."""
    return F.when(nodes > 1, F.length(F.bin(nodes - 1))).otherwise(0)


def _digest(level: Column, at: Column, digests: int = 1) -> Column:
    return F.substring(level, at * HEX + 1, F.lit(digests * HEX))


def _parents(level: Column) -> Column:
    """The level above: a digest of every two neighbours, or of a last single one."""
    pairs = F.ceil(F.length(level) / (2 * HEX)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), pairs - 1),
                                    lambda i: F.sha2(_digest(level, i * 2, 2), 256)), "")


def _siblings(levels: Column, at: Column) -> Column:
    """The digest beside the way up from node ``at`` on each level but the top
    one; empty where a last node is alone."""
    beside = lambda level, depth: _digest(level, F.call_function("shiftright", at, depth).bitwiseXOR(1))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _grow(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Blocks of binary trees over ``nodes``, round by round. Columns of nodes:
    tree, size (nodes in the tree, at most ``largest``), position there from 0,
    digest, and others to keep."""
    rounds = []
    while True:
        members = F.sort_array(F.collect_list(F.struct(
            "position", "digest", *(c for c in nodes.columns if c not in ("tree", "size", "position", "digest")))))
        # A tree that one block holds ends at its root, others fill every level.
        height = F.least(_height(F.col("size")), F.lit(BLOCK_LEVELS))
        above = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
        levels = F.aggregate(above, F.array(F.array_join("members.digest", "")),
                             lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
        blocks = (nodes.groupBy("tree", "size", F.shiftright("position", BLOCK_LEVELS).alias("block"))
                  .agg(members.alias("members")).withColumn("levels", levels).checkpoint())
        rounds.append(blocks)
        if largest <= BLOCK:
            return rounds
        largest = -(-largest // BLOCK)
        nodes = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"),
                              F.col("block").alias("position"), _top().alias("digest"))


def _top() -> Column:
    return F.element_at("levels", -1)


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes that ``rounds`` were grown from, as columns tree and member,
    with ``siblings``, the digests beside each one's way up. ``above`` (tree,
    siblings and others to keep) has those beyond each tree's root."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        beyond = broadcast_if_small(above.withColumnRenamed("siblings", "beyond"), BROADCAST_BLOCKS)
        nodes = (blocks.select("tree", "block", "levels", "members").join(beyond, ["tree", "block"])
                 .select("*", F.posexplode("members").alias("at", "member"))
                 .withColumn("siblings", F.concat(_siblings(F.col("levels"), F.col("at")), "beyond"))
                 .drop("block", "levels", "members", "beyond", "at"))
        above = nodes.withColumn("block", F.col("member.position")).drop("member")
    return nodes


def build_manifest(rows: DataFrame, group_col: str = "lang", id_col: str = "doc_id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """The place and proof of every row of ``rows``, which has its digest in
    the column ``leaf``: id, group, leaf, position in its group, group_size,
    group_position, subroot (the group's root), root, siblings (an array with one
    digest, or an empty string, per level) and the columns ``keep``.

    A group's leaves are ordered by id, nulls first, then by digest; groups by
    their UTF-8 bytes, that of null first. One group may hold most of the rows: its
    leaves are numbered and hashed in blocks of equal size. Without rows the
    manifest is empty."""
    ensure_checkpoint_dir(rows.sparkSession)
    # Other columns may be named like those used here.
    kept = {f"kept_{i}": name for i, name in enumerate(keep)}
    # In a struct, nulls equal each other.
    leaves = rows.select(F.struct(F.col(group_col).alias("name")).alias("tree"),
                         F.col(id_col).alias("id"), F.col("leaf").alias("digest"),
                         *(F.col(name).alias(k) for k, name in kept.items())).checkpoint()
    numbered = with_row_number(leaves, ["tree", "id", "digest"], "number")
    groups = with_row_number(numbered.groupBy("tree").agg(F.count("*").alias("size"), F.min("number").alias("first")),
                             ["tree"], "group").checkpoint()
    largest, n_groups = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    placed = numbered.join(broadcast_if_small(groups.select("tree", "size", "first")), "tree").select(
        "tree", "size", (F.col("number") - F.col("first")).alias("position"), "digest", "id", *kept)
    trees = _grow(placed, largest)
    subroots = trees[-1].select("tree", _top().alias("digest")).join(groups, "tree").select(
        F.lit(0).alias("tree"), F.lit(n_groups).cast("long").alias("size"),
        (F.col("group") - 1).alias("position"), "digest", F.col("tree").alias("of"),
        F.col("size").alias("group_size"))
    top = _grow(subroots, n_groups)
    root = top[-1].select("tree", _top().alias("root"), F.array().cast("array<string>").alias("siblings"))
    above = _proofs(top, root).select(
        "member.of", "member.group_size", F.col("member.position").alias("group_position"),
        F.col("member.digest").alias("subroot"), "root", "siblings").withColumnRenamed("of", "tree")
    return _proofs(trees, above).select(
        F.col("member.id").alias(id_col), F.col("tree.name").alias(group_col),
        F.col("member.digest").alias("leaf"), "member.position", "group_size", "group_position",
        "subroot", "root", "siblings", *(F.col("member")[k].alias(name) for k, name in kept.items()))


def folded_root(leaf: Column) -> Column:
    """The root to which ``leaf`` leads along the proof in a row of
    ``build_manifest``; only the row's own leaf leads to the manifest's root."""
    height = _height(F.col("group_size"))

    def up(node: Column, step: Column) -> Column:
        # Bits of the position say on which side a node lies, first in its group's tree.
        at = F.when(step["level"] < height, F.call_function("shiftright", F.col("position"), step["level"])) \
            .otherwise(F.call_function("shiftright", F.col("group_position"), step["level"] - height))
        return F.sha2(F.when(at % 2 == 1, F.concat(step["digest"], node))
                      .otherwise(F.concat(node, step["digest"])), 256)

    steps = F.transform("siblings", lambda digest, i: F.struct(digest.alias("digest"), i.alias("level")))
    return F.aggregate(steps, leaf, up)
