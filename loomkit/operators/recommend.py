"""Item-based collaborative filtering on a table of ratings
``(user_id, item_id, rating)``, repeated rows kept.

``m(u,i)`` is the number of rows of user u for item i and ``r(u,i)`` the
largest of their ratings. The co-occurrence matrix is
``C(i,j) = sum over users of m(u,i) * m(u,j)`` for ``i != j``, and the score
of an unrated candidate item is ``sum over j rated by u of r(u,j) * C(i,j)``.

Everything stays distributed in long form: rows ``(item_id, other_id, cnt)``
for the matrix and ``(user_id, item_id, score)`` for scores. Rows are
pre-aggregated to ``(user, item)`` before any self-join, each unordered item
pair is counted once and mirrored, and hot keys (a user with a huge basket,
an item everybody rates) are cut into parts of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.score_tiles import tile_better_counts, tile_grid, tile_scores, tile_top_scores
from loomkit.session import (DEFAULT_BROADCAST_ROWS, broadcast_if_small, ensure_checkpoint_dir,
                             row_count_at_most)

# Candidate items per block when pairing users with every candidate; a block
# is one array value, so this bounds the size of a single row.
GRID_BLOCK_ITEMS = 50_000

# Runs of candidate items in a tile's block, and the most that are broadcast (some
# 3 million items).
BLOCK_RUNS = 8
BROADCAST_RUNS = 25_000

# Largest co-occurrence matrix (in cells) that is broadcast for scoring.
BROADCAST_MATRIX_CELLS = 5_000_000


def user_item_counts(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, m, r``: rows per (user, item) and largest rating."""
    return (ratings.groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("m"), F.max("rating").alias("r")))


def user_baskets(ratings: DataFrame) -> DataFrame:
    """Each user's items as one ascending list, one entry per rating row.

    Rows are first combined per (user, item), so a user's list is built from
    at most one entry per distinct item and expanded by its count."""
    ui = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("m"))
    return (ui.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("item_id", "m"))).alias("_e"))
            .select("user_id", F.flatten(F.transform(
                "_e", lambda e: F.array_repeat(e["item_id"], e["m"].cast("int"))))
                .alias("items")))


# Items of one user that a single task pairs with each other.
BASKET_PART = 2000


def _half_pairs(ui: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Each unordered pair (i < j) of items sharing a user, weighted by
    ``m(u,i) * m(u,j)``.

    Baskets of more than ``basket_part`` items are cut into parts, and every
    two parts meet under a key of their own, so that the pairs of one user
    spread over many tasks."""
    large = (ui.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > basket_part)
             .select("user_id", F.ceil(F.col("n") / basket_part).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (ui.join(large, "user_id", "left")
             .withColumn("part", F.pmod(F.xxhash64("item_id"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("user_id", F.least("part", "other").alias("first"),
                     F.greatest("part", "other").alias("second"), "part", "item_id", "m"))
    key = ["user_id", "first", "second"]
    a = dealt.select(*key, F.col("part").alias("pi"), F.col("item_id").alias("i"), F.col("m").alias("mi"))
    b = dealt.select(*key, F.col("part").alias("pj"), F.col("item_id").alias("j"), F.col("m").alias("mj"))
    # Items of the same part meet only where that part meets itself.
    once = (F.col("first") == F.col("second")) | (F.col("pi") != F.col("pj"))
    return (a.join(b, key).filter((F.col("i") < F.col("j")) & once)
            .select("user_id", "i", "j", (F.col("mi") * F.col("mj")).alias("w")))


def mirror(df: DataFrame, i: str, j: str, cols: list[str]) -> DataFrame:
    """Both orientations of every (i, j) row, without a shuffle."""
    both = F.explode(F.array(
        F.struct(F.col(i).alias("item_id"), F.col(j).alias("other_id")),
        F.struct(F.col(j).alias("item_id"), F.col(i).alias("other_id"))))
    return df.select(both.alias("_p"), *cols).select("_p.item_id", "_p.other_id", *cols)


def item_pairs(ratings: DataFrame) -> DataFrame:
    """Every ordered pair of different items of a user, repeated
    ``m(u,i) * m(u,j)`` times: ``user_id, item_id, other_id``."""
    half = _half_pairs(user_item_counts(ratings))
    both = mirror(half, "i", "j", ["user_id", "w"])
    return (both.select("user_id", "item_id", "other_id",
                        F.explode(F.array_repeat(F.lit(0), F.col("w").cast("int"))).alias("_k"))
            .drop("_k"))


def item_cooccurrence(ratings: DataFrame) -> DataFrame:
    """Symmetric co-occurrence counts without a diagonal:
    ``item_id, other_id, cnt``."""
    return cooccurrence_from_counts(user_item_counts(ratings))


def cooccurrence_from_counts(ui: DataFrame) -> DataFrame:
    """As ``item_cooccurrence``, from ``user_id, item_id, m``."""
    half = _half_pairs(ui).groupBy("i", "j").agg(F.sum("w").alias("cnt"))
    return mirror(half, "i", "j", ["cnt"])


def changed_pairs(baskets: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """How much new rating rows raise the co-occurrence of each two items of
    a user, of which at least one has new rows: ``i, j, w``, in one order.

    ``baskets`` holds all items of the users with new rows: ``user_id, item_id``,
    ``m`` (rows now) and ``dm`` (new ones among them, null where there are none).
    Each item with new rows meets the user's whole basket. Both sides are cut
    into parts of about ``basket_part`` items, and every two parts meet under a
    key of their own, so that one user's pairs spread over many tasks."""
    def parts(n):
        return F.greatest(F.ceil(n / basket_part), F.lit(1)).cast("int")

    large = (baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count("dm").alias("new"))
             .filter(F.col("n") > basket_part)
             .select("user_id", parts(F.col("new")).alias("rows"), parts(F.col("n")).alias("cols")))
    rows, cols = F.coalesce("rows", F.lit(1)), F.coalesce("cols", F.lit(1))
    dealt = baskets.join(large, "user_id", "left")
    place = F.xxhash64("item_id")
    new = dealt.filter("dm IS NOT NULL").select(
        "user_id", F.pmod(place, rows).cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0), cols - 1)).alias("col"),
        F.col("item_id").alias("i"), F.col("m").alias("mi"), F.col("dm").alias("di"))
    every = dealt.select(
        "user_id", F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"),
        F.pmod(place, cols).cast("int").alias("col"),
        F.col("item_id").alias("j"), F.col("m").alias("mj"), F.coalesce("dm", F.lit(0)).alias("dj"))
    key = ["user_id", "row", "col"]
    # Two items with new rows meet twice, and count once.
    once = (F.col("i") < F.col("j")) | ((F.col("i") > F.col("j")) & (F.col("dj") == 0))
    before = (F.col("mi") - F.col("di")) * (F.col("mj") - F.col("dj"))
    # Rows fan out in the join, so tasks are not sized by bytes.
    new, every = (side.repartition(_fanout_partitions(baskets), *key) for side in (new, every))
    return (new.join(every, key).filter(once)
            .select(F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"),
                    (F.col("mi") * F.col("mj") - before).alias("w")))


def cooccurrence_changes(baskets: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """What new rating rows add to the co-occurrence matrix: ``item_id,
    other_id, cnt``. ``baskets`` is that of ``changed_pairs``."""
    half = changed_pairs(baskets, basket_part).groupBy("i", "j").agg(F.sum("w").alias("cnt"))
    return mirror(half, "i", "j", ["cnt"])


def cooccurrence_rows(cooc: DataFrame) -> DataFrame:
    """One sparse matrix row per item: ``item_id, neighbors`` mapping each
    co-occurring item to its count, keys ascending."""
    # Two plain lists take half the room of one of structs while they are gathered.
    return (cooc.groupBy("item_id").agg(F.collect_list("other_id").alias("others"), F.collect_list("cnt").alias("cnts"))
            .select("item_id", F.map_from_entries(F.sort_array(F.arrays_zip("others", "cnts"))).alias("neighbors")))


def cooccurrence_lines(rows: DataFrame) -> DataFrame:
    """Render matrix rows as ``item<TAB>other,cnt/other,cnt/...`` lines."""
    entries = F.transform(F.map_entries("neighbors"), lambda e: F.concat(
        e["key"].cast("string"), F.lit(","), e["value"].cast("string")))
    return rows.select(F.concat(F.col("item_id").cast("string"), F.lit("\t"),
                                F.array_join(entries, "/")).alias("value"))


def user_rating_vectors(ratings: DataFrame) -> DataFrame:
    """``user_id, ratings``: item to largest rating, keys ascending."""
    ui = ratings.groupBy("user_id", "item_id").agg(F.max("rating").alias("r"))
    return (ui.groupBy("user_id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(
                F.struct("item_id", "r")))).alias("ratings")))


def candidate_items(ratings: DataFrame) -> DataFrame:
    """Items with at least one co-occurring item: the items of baskets that
    hold two or more distinct items (the keys of the co-occurrence matrix,
    found without building it)."""
    return _candidates(ratings.select("user_id", "item_id").distinct())


def _candidates(ui: DataFrame) -> DataFrame:
    multi = (ui.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
             .filter(F.col("d") >= 2).select("user_id"))
    return ui.join(multi, "user_id", "left_semi").select("item_id").distinct()


def _restrict(df: DataFrame, users: DataFrame | None) -> DataFrame:
    return df if users is None else df.join(users, "user_id", "left_semi")


def _prepare(ui: DataFrame, users: DataFrame | None):
    """Materialize the per-(user, item) table and the batch of users once in
    the checkpoint folder: every scoring step reads them."""
    ensure_checkpoint_dir(ui.sparkSession)
    ui = ui.checkpoint()
    if users is None:
        return ui, None
    return ui, broadcast_if_small(users.select("user_id").distinct().checkpoint())


def unrated_candidates(ratings: DataFrame, users: DataFrame | None = None,
                       candidates: DataFrame | None = None) -> DataFrame:
    """Every (user, candidate item) pair where the user never rated the item."""
    ui, users = _prepare(user_item_counts(ratings), users)
    return unrated_from_counts(ui, users, candidates)


def unrated_from_counts(ui: DataFrame, users: DataFrame | None = None,
                        candidates: DataFrame | None = None) -> DataFrame:
    """``user_id, item_id`` of every candidate a user has not rated.

    The rows are made in tiles of a group of users and a block of items. Each task
    goes through its block in short runs of items and repeats a run for one user
    after the other, so that the rows take little room when they are stored: there
    are users times items."""
    rated = _restrict(ui, users).groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))
    cands = candidates if candidates is not None else _candidates(ui)
    groups, blocks = tile_grid(ui.sparkSession, rated.count(), cands.count())

    def run(item):
        return F.pmod(F.xxhash64(item), F.lit(blocks * BLOCK_RUNS)).cast("int")

    def every(first, n):
        return F.explode(F.sequence(first, first + (n - 1)))

    items = cands.groupBy(run("item_id").alias("run")).agg(F.collect_list("item_id").alias("items"))
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int")
    # A tile needs to know only the rated items of its own block.
    own = F.filter("rated", lambda i: F.floor(run(i) / BLOCK_RUNS) == F.col("block"))
    tiles = (rated.withColumn("block", every(F.lit(0), blocks)).select("user_id", "block", own.alias("rated"))
             .repartitionById(groups * blocks, group * blocks + F.col("block"))
             .select("user_id", "rated", every(F.col("block") * BLOCK_RUNS, BLOCK_RUNS).alias("run")))
    left = F.when(F.size("rated") == 0, F.col("items")).otherwise(F.array_except("items", "rated"))
    # Sorted after the join, for which Spark would leave out the sorting.
    return (tiles.join(broadcast_if_small(items, BROADCAST_RUNS), "run").sortWithinPartitions("run", "user_id")
            .select("user_id", F.explode(left).alias("item_id")))


def _grid(ui: DataFrame, users: DataFrame | None = None,
          candidates: DataFrame | None = None) -> DataFrame:
    """One row per (user, candidate block): ``user_id, _rated, _items``.

    Candidates are cut into blocks of at most ``GRID_BLOCK_ITEMS`` items
    held as arrays; each user row meets each block through an equi-join on
    the block number. Only the block table (at most the candidate list) is
    broadcast, and only once its size is checked."""
    rated = _restrict(ui, users).groupBy("user_id").agg(
        F.collect_set("item_id").alias("_rated"))
    cands = candidates if candidates is not None else _candidates(ui)
    n_cands = cands.count()
    n_blocks = max(1, math.ceil(n_cands / GRID_BLOCK_ITEMS))
    blocks = (cands.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("_blk"))
              .agg(F.collect_list("item_id").alias("_items")))
    block_ids = F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))
    # Each (user, block) row expands to a whole block of candidates, so
    # spread users over an explicit number of partitions rather than one
    # sized for the (small) input; a user's rows are bounded by the
    # candidate count.
    users_per_block = (rated.select("user_id", "_rated", F.explode(block_ids).alias("_blk"))
                       .repartition(_fanout_partitions(ui), "user_id"))
    return users_per_block.join(broadcast_if_small(blocks, 64), "_blk") \
        .select("user_id", "_rated", "_items")


def nonzero_scores(ratings: DataFrame, cooc: DataFrame | None = None,
                   users: DataFrame | None = None) -> DataFrame:
    """Scores of unrated items that co-occur with something the user rated."""
    ui, users = _prepare(user_item_counts(ratings), users)
    return _scores(ui, cooc, users, include_zero=False)


def top_scores(ratings: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best rows of ``nonzero_scores`` with their ``rank``, ties to
    the smaller item id. Only the best of each tile are ranked."""
    ui, _ = _prepare(user_item_counts(ratings), None)
    best = tile_top_scores(ui, cooccurrence_from_counts(ui).checkpoint(), k)
    return top_per_key(best, "user_id", [F.col("score").desc(), F.col("item_id").asc()], k)


def better_counts(ui: DataFrame, cooc: DataFrame, marks: DataFrame) -> DataFrame:
    """``user_id, better``: how many of a user's scored items come before the item
    in ``marks`` (``user_id, mark_item, mark_score``)."""
    return tile_better_counts(ui, cooc, marks).groupBy("user_id").agg(F.sum("better").alias("better"))


def matrix_products(weights: DataFrame, cooc: DataFrame) -> DataFrame:
    """``user_id, item_id, p``: the matrix ``cooc`` times each user's ``r`` per
    item in ``weights`` (``user_id, item_id, r``). Few weights go to the matrix,
    which then stays where it is."""
    if row_count_at_most(weights, DEFAULT_BROADCAST_ROWS):
        few = F.broadcast(weights.select("user_id", F.col("item_id").alias("other_id"), "r"))
        return (cooc.join(few, "other_id").groupBy("user_id", "item_id")
                .agg(F.sum(F.col("r") * F.col("cnt")).alias("p")))
    return _products(weights, cooc, None, BROADCAST_MATRIX_CELLS)


def _products(ui: DataFrame, cooc: DataFrame | None, users: DataFrame | None,
              broadcast_cells: int) -> DataFrame:
    """Per-(user, item) sums ``user_id, item_id, p`` of the partial products
    (rated items included; they are removed later), hash-partitioned by
    user so that later per-user steps need no further shuffle.

    With a matrix (given, or built for all users) this is a sparse
    matrix-vector product: each user's ratings meet the matrix rows of the
    rated items. A matrix of checked size is broadcast; ratings are
    partitioned by user over an explicit number of partitions (each rating
    fans out to a whole matrix row, so size-based coalescing would starve
    the join) and summed in place. Hot users, those holding more than one
    partition's share of the ratings, are split: their ratings are spread
    by (user, rated item) and their sums shuffled by (user, item), so no
    task carries a hot user's whole fan-out. A matrix of more than
    ``broadcast_cells`` cells is joined by a shuffle on the rated item, with
    the ratings of hot items dealt over copies of their matrix row.

    For a batch of ``users`` without a precomputed matrix the product is
    reassociated through user-user weights ``w(u,v) = sum_j r(u,j) m(v,j)``,
    so only the part of the matrix the batch needs is ever touched; for an
    unrated item ``i`` both forms agree because ``i`` never equals a rated
    ``j``. Popular items and neighbours with many ratings are split likewise.
    """
    vec = _restrict(ui.select("user_id", "item_id", "r"), users)
    n_parts = _fanout_partitions(ui)

    def summed(df: DataFrame) -> DataFrame:
        return (df.groupBy("user_id", "item_id").agg(F.sum("p").alias("p"))
                .repartition(n_parts, "user_id"))

    if cooc is None and users is not None:
        # Everybody's ratings of an item, and all items of a neighbour, may be many.
        everyone = ui.select(F.col("user_id").alias("v"), F.col("item_id").alias("j"), "m")
        mv, wanted = _salted(everyone, vec.select("user_id", F.col("item_id").alias("j"), "r"), n_parts,
                             "j", "v")
        w = (mv.join(wanted, ["j", "salt"])
             .groupBy("user_id", "v").agg(F.sum(F.col("r") * F.col("m")).alias("w")))
        mi, w = _salted(everyone, w, n_parts, "v", "j")
        # An unrated item reached through a neighbour v shares v's basket
        # with a rated item, so it is always a candidate.
        return summed(mi.join(w, ["v", "salt"]).select("user_id", F.col("j").alias("item_id"),
                                                       (F.col("w") * F.col("m")).alias("p")))
    if cooc is None:
        ensure_checkpoint_dir(ui.sparkSession)
        cooc = cooccurrence_from_counts(ui).checkpoint()
    c = cooc.select(F.col("other_id").alias("j"), "item_id", "cnt")
    v = vec.select("user_id", F.col("item_id").alias("j"), "r")
    product = (F.col("r") * F.col("cnt")).alias("p")
    if not row_count_at_most(c, broadcast_cells):
        v, c = _salted(v, c, n_parts, "j", "user_id")
        return summed(v.join(c, ["j", "salt"]).select("user_id", "item_id", product))
    hot = [r.user_id for r in _hot_keys(v, "user_id", n_parts).collect()]
    is_hot = F.col("user_id").isin(hot) if hot else F.lit(False)
    normal = (v.filter(~is_hot).repartition(n_parts, "user_id")
              .join(F.broadcast(c), "j").select("user_id", "item_id", product)
              .groupBy("user_id", "item_id").agg(F.sum("p").alias("p")))
    if not hot:
        return normal
    spread = (v.filter(is_hot).repartition(n_parts, "user_id", "j")
              .join(F.broadcast(c), "j").select("user_id", "item_id", product))
    return normal.unionByName(summed(spread))


def _hot_keys(v: DataFrame, key: str, n_parts: int) -> DataFrame:
    """Keys with more rows than one partition's share, and how many shares
    they fill: ``key, shares``. At most ``n_parts`` keys can exceed it, so the
    table is small by construction."""
    share = max(1, v.count() // n_parts)
    return (v.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > share)
            .select(key, F.ceil(F.col("n") / share).cast("int").alias("shares")))


def _salted(many: DataFrame, few: DataFrame, n_parts: int, key: str,
            spread: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a column ``salt``: the rows that
    ``many`` has of a hot key are dealt over several salts by ``spread``, and each
    salt has a copy of the rows that ``few`` has of it."""
    hot = F.broadcast(_hot_keys(many, key, n_parts))
    shares = F.coalesce("shares", F.lit(1))
    many = many.join(hot, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread), shares).cast("int")).drop("shares")
    # Rows fan out in the join, so tasks are not sized by bytes.
    many = many.repartition(n_parts, key, "salt")
    few = few.join(hot, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
    return many, few


def _fanout_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def _scores(ui: DataFrame, cooc: DataFrame | None, users: DataFrame | None,
            include_zero: bool, broadcast_cells: int = BROADCAST_MATRIX_CELLS) -> DataFrame:
    """Scores of all users are computed in tiles. For a batch of ``users``,
    partial products are summed per (user, item) in one aggregation that also
    sees a marker row for every rated pair (to drop them) and, with
    ``include_zero``, a zero row for every candidate of every user."""
    if users is None:
        return tile_scores(ui, cooccurrence_from_counts(ui).checkpoint() if cooc is None else cooc, include_zero)
    prod = _products(ui, cooc, users, broadcast_cells).select(
        "user_id", "item_id", "p", F.lit(1).alias("_hit"), F.lit(0).alias("_rated"))
    # Every part is hash-partitioned by user with the same count, so the
    # sums below and any per-user ranking after them need no shuffle.
    n_parts = _fanout_partitions(ui)
    rated = _restrict(ui, users).repartition(n_parts, "user_id").select(
        "user_id", "item_id", F.lit(0.0).alias("p"), F.lit(0).alias("_hit"),
        F.lit(1).alias("_rated"))
    parts = prod.unionByName(rated)
    if include_zero:
        zeros = _grid(ui, users).select(
            "user_id", F.explode("_items").alias("item_id"), F.lit(0.0).alias("p"),
            F.lit(0).alias("_hit"), F.lit(0).alias("_rated"))
        parts = parts.unionByName(zeros)
    summed = parts.groupBy("user_id", "item_id").agg(
        F.sum("p").alias("score"), F.max("_hit").alias("_hit"), F.max("_rated").alias("_rated"))
    keep = F.col("_rated") == 0
    if not include_zero:
        keep = keep & (F.col("_hit") == 1)
    return summed.filter(keep).select("user_id", "item_id", F.col("score").cast("double"))


def recommend(ratings: DataFrame, users: DataFrame | None = None,
              include_zero: bool = True, cooc: DataFrame | None = None,
              broadcast_cells: int = BROADCAST_MATRIX_CELLS) -> DataFrame:
    """``user_id, item_id, score`` for every unrated candidate of every user
    (or of ``users``), zero scores included unless ``include_zero`` is False.
    The matrix always comes from everybody's ratings. For a batch of users, a
    given one is broadcast while it has at most ``broadcast_cells`` cells."""
    return recommend_from_counts(user_item_counts(ratings), users, include_zero, cooc,
                                 broadcast_cells)


def recommend_from_counts(ui: DataFrame, users: DataFrame | None = None,
                          include_zero: bool = True, cooc: DataFrame | None = None,
                          broadcast_cells: int = BROADCAST_MATRIX_CELLS) -> DataFrame:
    """As ``recommend``, from per-(user, item) state ``user_id, item_id, m, r``
    (row count and largest rating), e.g. maintained by a stream."""
    ui, users = _prepare(ui, users)
    return _scores(ui, cooc, users, include_zero, broadcast_cells)


def top_per_key(df: DataFrame, key: str, order: list, k: int,
                rank_col: str = "rank") -> DataFrame:
    """Top k rows per key with a 1-based rank (partial limit before the
    shuffle, so a hot key forwards at most k rows per task)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def diff_scores(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Bag difference of two score tables in both directions:
    ``side, user_id, item_id, score``; empty when they are equal."""
    cols = ["user_id", "item_id", "score"]
    e = expected.select(*cols)
    a = actual.select(*cols)
    return (e.exceptAll(a).select(F.lit("expected_only").alias("side"), *cols)
            .unionByName(a.exceptAll(e).select(F.lit("actual_only").alias("side"), *cols)))
