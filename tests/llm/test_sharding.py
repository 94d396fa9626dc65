"""Shards of equal size whose places follow from the rows alone."""

from collections import defaultdict

from pyspark.sql import functions as F

from loomkit.llm import sharding as S


def test_permutation_hits_every_number_once(spark):
    for rows in (1, 2, 3, 10, 97, 1000):
        places = [r[0] for r in spark.range(rows).select(S.permuted(F.col("id"), rows, 3)).collect()]
        assert sorted(places) == list(range(rows))
    assert places != sorted(places)
    other = [r[0] for r in spark.range(rows).select(S.permuted(F.col("id"), rows, 4)).collect()]
    assert sum(a == b for a, b in zip(places, other)) < 20


def test_places_do_not_depend_on_partitions(spark, tmp_path):
    # Repeated rows, nulls, and columns named like those that are added.
    rows = [(i, "text", 1) for i in range(500)] + [(3, "text", 1)] * 40 + [(None, None, None)] * 7
    table = spark.createDataFrame(rows, "doc_id long, text string, number int")
    placed = S.assign_shards(table.repartition(7), 8, seed=5)
    again = S.assign_shards(table.coalesce(1), 8, seed=5)
    assert sorted(map(repr, placed.collect())) == sorted(map(repr, again.collect()))
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert {len(s) for s in slots.values()} == {len(rows) // 8, len(rows) // 8 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    S.write_shards(placed, str(tmp_path / "shards"), 3)
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=0")).count() == len(slots[0])


def test_fewer_rows_than_shards(spark):
    table = spark.createDataFrame([(1,), (2,)], "doc_id long")
    assert sorted((r.shard, r.slot) for r in S.assign_shards(table, 8).collect()) == [(0, 0), (1, 0)]
    assert S.assign_shards(table.limit(0), 8).count() == 0
