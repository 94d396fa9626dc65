"""Reproducible shuffling of a table into shards of equal row counts.

Rows are numbered in a fixed order, and a keyed permutation of these numbers
says where each row goes. The permutation is a Feistel network: half of a number
is shifted by a hash of the other half, in turns, which can always be undone.
It works on a grid slightly larger than the table, and a number that leaves the
table is sent on until it is back (cycle walking). So a row's shard and slot
follow from its number alone, and no row waits for another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
# Numbers outside the table are rarer than one in the square root of its rows,
# so a walk of this length does not occur; if it did, the job would fail.
WALK = 64
# Parts of a table that are numbered side by side; their sizes are broadcast.
PARTS = 1 << 14


def _quotient(x: Column, by: int) -> Column:
    return F.call_function("div", x, F.lit(by))


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """Where a permutation of 0 to ``rows`` - 1, chosen by ``seed``, sends
    ``number``."""
    width = math.isqrt(max(rows - 1, 0)) + 1
    height = max(1, -(-rows // width))
    # Sides of both halves, for even and odd rounds.
    sides = F.array(F.lit(width).cast("long"), F.lit(height).cast("long"))

    def turn(halves: Column, step: Column) -> Column:
        shift = F.xxhash64(F.lit(seed), step, halves["still"])
        moved = F.pmod(halves["moving"] + F.pmod(shift, F.get(sides, step % 2)), F.get(sides, step % 2))
        return F.struct(halves["still"].alias("moving"), moved.alias("still"))

    def network(x: Column) -> Column:
        start = F.struct(_quotient(x, height).alias("moving"), F.pmod(x, F.lit(height)).alias("still"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn,
                           lambda halves: halves["moving"] * height + halves["still"])

    inside = lambda x: x < rows
    walk = lambda x: F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), x,
                                 lambda y, _: F.when(inside(y), y).otherwise(network(y)))
    first = F.transform(F.array(network(number)), lambda x: F.when(inside(x), x).otherwise(walk(x)))
    return F.transform(first, lambda x: F.when(inside(x), x).otherwise(
        F.raise_error(F.lit("no place found; use another seed")).cast("long")))[0]


def numbered_rows(table: DataFrame, id_col: str = "doc_id", number_col: str = "number") -> DataFrame:
    """``table`` with a number from 0 for each row, gapless, which depends only
    on the rows. Rows are dealt over parts by a hash of their id and numbered
    part by part; rows with one id are ordered by their other columns, in one
    task, so most ids should be distinct."""
    part = F.pmod(F.xxhash64(id_col), F.lit(PARTS))
    sizes = table.select(part.alias("_part")).groupBy("_part").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(id_col, *(c for c in table.columns if c != id_col))
    return (table.withColumn("_part", part).withColumn(number_col, F.row_number().over(within))
            .join(F.broadcast(before), "_part")
            .withColumn(number_col, F.col(number_col) - 1 + F.col("_before"))
            .select(*table.columns, number_col))


def assign_shards(table: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """``table`` with each row's ``shard`` (from 0) and ``slot`` there (from 0,
    gapless), in an order shuffled by ``seed``.

    Shards differ by one row at most. The same rows, shards and seed give the
    same places, however the table is partitioned. Repeated rows, nulls and
    copies of a text are rows like all others. All columns take part in the
    shuffle, and must be sortable, so leave out or digest what is not needed."""
    rows = table.count()
    place = permuted(F.col("_number"), rows, seed)
    placed = numbered_rows(table, id_col, "_number").withColumn("_place", place)
    return placed.select(*table.columns, F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
                         _quotient(F.col("_place"), shards).alias("slot"))


def write_shards(placed: DataFrame, path: str, tasks: int) -> None:
    """Write the rows of ``assign_shards`` to a new folder, each shard in a
    folder ``shard=<n>`` of its own, in files that follow the slots. The rows are
    spread evenly over ``tasks`` tasks, so large shards have several files."""
    (placed.repartitionByRange(tasks, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
