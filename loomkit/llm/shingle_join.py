"""Exact similarity join of documents on their word shingles.

Documents with equal shingle sets are compared as one. A set can only be
similar to another if most of its shingles occur elsewhere, so sets with too
many shingles of their own drop out first. The others meet in blocks: two
similar sets always share one of their rarest shingles. Each block is joined
by a signature tree, whose nodes hold the combined token bitmaps and the size
range of the sets below; pairs of nodes that cannot hold enough overlap are
skipped whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.components import connected_components
from loomkit.llm.scratch import steps_on_disk

WORDS = 5
PERCENT = 75  # least intersection, in hundredths of the union
# Shingles with a hash below this part of all hashes are looked up in the
# whole corpus first: enough to see that a text is mostly its own.
FIRST_LOOK = 0.375
BLOCK_SETS = 4000  # larger blocks are joined in parts

BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTERS = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % 2 ** 64, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class Shingler:
    """Turns texts into sorted sets of 64-bit shingle hashes."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.powers = self.inverse = np.ones(1, np.uint64)

    def shingles(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode().lower(), np.uint8)  # A-Z only
        if len(data) >= len(self.powers):
            size = 2 * len(data) + 1
            self.powers, self.inverse = _powers(BASE, size), _powers(pow(BASE, -1, 2 ** 64), size)
        # Starts and ends of words take turns among the edges.
        edges = np.flatnonzero(np.diff(BLANK[data], prepend=True, append=True))
        if not len(edges):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * self.powers[:len(data)], out=sums[1:])
        start, end = edges[::2], edges[1::2]
        word = (sums[end] - sums[start]) * self.inverse[start]
        word = (word ^ (word >> np.uint64(31))) * MIX
        count = max(1, len(word) - self.words + 1)
        mixed = np.zeros(count, np.uint64)
        for at in range(min(self.words, len(word))):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + word[at:at + count]
        mixed.sort()
        return mixed[np.diff(mixed, prepend=~mixed[:1]) != 0]


def _set_id(shingles: np.ndarray) -> int:
    """One number for a whole set; unequal sets share one with odds of 2^-64."""
    mixed = (shingles ^ (shingles >> np.uint64(32))) * np.uint64(BASE)
    total = int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64))
    return (total * int(MIX) + len(shingles)) % 2 ** 64 - 2 ** 63


def _arrays(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def shingle_sets(docs: DataFrame, below: float = 1.0, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, set_id and shingles (those in the given lower part
    of all hashes, sorted as unsigned numbers) of ``docs`` (doc_id, text)."""
    limit = np.uint64(min(2 ** 64 - 1, int(below * 2 ** 64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                sets = [shingler.shingles(t) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_id(s) for s in sets], pa.int64()),
                     _arrays([s[:np.searchsorted(s, limit, side="right")] for s in sets])],
                    names=["doc_id", "n_shingles", "set_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long, shingles array<long>")


class SignatureTree:
    """Sets in a binary tree; finds links until all that can be are joined."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT):
        self.sets, self.percent = sets, percent
        self.root = list(range(len(sets)))
        sizes = np.array([len(s) for s in sets])
        bits = min(1 << 14, max(64, 1 << int(4 * sizes.max()).bit_length()))
        marks = np.zeros((len(sets), bits), bool)
        for row, s in zip(marks, sets):
            row[s & np.uint64(bits - 1)] = True
        bitmaps = np.packbits(marks, axis=1).view(np.uint64)
        # Tokens of a set beyond its bits: so many more may two sets share.
        extra = sizes - marks.sum(1)
        self.levels = [(bitmaps, sizes, sizes, extra)]
        while len(bitmaps) > 1:
            at = np.arange(0, len(bitmaps), 2)
            bitmaps = np.bitwise_or.reduceat(bitmaps, at)
            low, high, extra = (f.reduceat(x, at) for f, x in zip(
                (np.minimum, np.maximum, np.maximum), self.levels[-1][1:]))
            self.levels.append((bitmaps, low, high, extra))
        self.joined: set[tuple[int, int]] = set()

    def find(self, a: int) -> int:
        while self.root[a] != a:
            self.root[a] = a = self.root[self.root[a]]
        return a

    def group(self, level: int, node: int) -> int | None:
        """The group that all sets below a node belong to, if there is one."""
        if not level or (level, node) in self.joined:
            return self.find(node << level)
        group = self.group(level - 1, 2 * node)
        if group is None or (2 * node + 1 < len(self.levels[level - 1][1])
                             and self.group(level - 1, 2 * node + 1) != group):
            return None
        self.joined.add((level, node))
        return group

    def may_link(self, level: int, a: int, b: int) -> bool:
        """Whether sets below two nodes can have enough in common."""
        bitmaps, low, high, extra = self.levels[level]
        if self.percent * max(low[a], low[b]) > 100 * min(high[a], high[b]):
            return False
        most = int(np.bitwise_count(bitmaps[a] & bitmaps[b]).sum()) + min(extra[a], extra[b])
        return (100 + self.percent) * most >= self.percent * (low[a] + low[b])

    def link(self) -> list[int]:
        """For each set the first set of its group."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if a != b:
                group = self.group(level, a)
                if (group is not None and group == self.group(level, b)) or not self.may_link(level, a, b):
                    continue
            if not level:
                if a != b and self.similar(self.sets[a], self.sets[b]):
                    a, b = sorted((self.find(a), self.find(b)))
                    self.root[b] = a
                continue
            n = len(self.levels[level - 1][1])
            below = [(x, y) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1)
                     if x < n and y < n and (a != b or x <= y)]
            # Nodes with themselves come off the stack first.
            stack += [(level - 1, x, y) for x, y in sorted(below, key=lambda p: p[0] == p[1])]
        return [self.find(a) for a in range(len(self.sets))]

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = np.concatenate([a, b])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= self.percent * (len(both) - shared)


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct runs of ``words``
    words; a shorter text is one run) and component_id, the smallest id that
    links lead to, its own included.

    Two documents link if their shingles' intersection is at least ``percent``
    hundredths of the union. A-Z count as a-z and words end at ASCII white
    space. Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows come back as often as they came."""
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    with steps_on_disk(docs.sparkSession):
        return _groups(source, percent, words)


def _groups(source: DataFrame, percent: int, words: int) -> DataFrame:
    looked = shingle_sets(source, FIRST_LOOK, words).checkpoint()
    sets = (looked.filter("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    owners = (looked.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")))
    own = owners.filter("set_id = other").groupBy("set_id").agg(F.count("*").alias("own"))
    left = (sets.join(own, "set_id", "left")
            .filter(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
            .select("set_id", "doc_id").checkpoint())
    # What is left gets all its shingles.
    again = source.join(left.select("doc_id"), "doc_id", "left_semi")
    full = (shingle_sets(again, 1.0, words).join(left, ["set_id", "doc_id"], "left_semi")
            .dropDuplicates(["set_id"]).select("set_id", "n_shingles", "shingles").checkpoint())
    links = _links(full, _blocks(full, percent), percent)
    groups = connected_components(links).withColumnRenamed("id", "set_id")
    members = sets.select("set_id", "doc_id").join(groups, "set_id")
    first = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = (sets.join(groups, "set_id", "left").join(first, "component", "left")
             .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (looked.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id"))
                          .alias("set_id"))
            .join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _blocks(full: DataFrame, percent: int) -> DataFrame:
    """set_id and block of all sets that share a rare shingle with others.

    Of its n shingles a set may miss a quarter (at 75 per cent) in a similar
    one, so among any more than that, here its rarest, one is shared."""
    each = full.select("set_id", F.explode("shingles").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    rarest = (each.join(spread, "shingle").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
              .join(full.select("set_id", "n_shingles"), "set_id"))
    # Shingles that no other set has are the rarest, and need no look.
    enough = (F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1
              - (F.col("n_shingles") - F.size("shared"))).cast("int")
    keys = (rarest.filter(enough > 0)
            .select("set_id", F.explode(F.slice("shared", F.lit(1), enough)).alias("key"))
            .select("set_id", "key.shingle").checkpoint())
    first = keys.groupBy("shingle").agg(F.min("set_id").alias("first"))
    edges = keys.join(first, "shingle").select("set_id", "first").distinct()
    return connected_components(edges).toDF("set_id", "block")


def _links(full: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links (two set ids) that join all similar sets of each block."""
    size = blocks.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))
    placed = (blocks.join(size, "block")
              .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
              .join(full.select("set_id", "shingles"), "set_id").checkpoint())

    def join(group: pa.Table) -> pa.Table:
        ids = group["set_id"].to_numpy()
        shingles = group["shingles"].combine_chunks()
        values, ends = shingles.values.to_numpy().view(np.uint64), shingles.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(ends, ends[1:])]
        # Sets with the same least shingle are often similar: neighbours in the tree.
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i]), int(ids[i])))
        root = SignatureTree([sets[i] for i in order], percent).link()
        ids = ids[order]
        return pa.table({"a": ids, "b": ids[root]})

    pairs = "a long, b long"
    # Each part of a large block also gets the block's first set, which joins
    # parts that hold copies of one text.
    anchors = (placed.filter("set_id = block and parts > 1")
               .withColumn("part", F.explode(F.array_remove(
                   F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))))
    near = (placed.union(anchors.select(placed.columns)).groupBy("block", "part")
            .applyInArrow(join, pairs).filter("a != b").checkpoint())
    large = placed.filter("parts > 1")
    if large.isEmpty():
        return near
    # Large blocks that did not come together: all parts against each other.
    groups = connected_components(near).withColumnRenamed("id", "set_id")
    large = large.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = (large.groupBy("block").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .filter("a != b").select("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    across = (large.join(apart, "block", "left_semi").withColumn("other", other)
              .filter("part != other")
              .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")))
    return near.union(across.groupBy("block", "first", "second").applyInArrow(join, pairs)
                      .filter("a != b"))
