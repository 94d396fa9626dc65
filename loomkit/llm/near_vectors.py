"""Near-duplicate vectors found by lattice hashing.

Each table projects the vectors at random to eight dimensions and decodes
them to points of the E8 lattice, the densest in eight dimensions. A vector is
filed under its own point and looks into the nearest neighbouring ones; pairs
that meet are verified by their cosine.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.components import connected_components
from loomkit.llm.scratch import steps_on_disk
from loomkit.llm.vectors import is_finite, matrix

TABLES = 3
NEIGHBOURS = 4
# Length that a unit vector has on average in each of the eight dimensions:
# larger values make smaller cells. At this one, three tables with four
# neighbours find over 95 of 100 pairs of cosine 0.93, and nearly all above 0.97.
SPREAD = 0.6
CELL_ROWS = 4000  # cells with more rows are compared in blocks
BATCH_ROWS = 50_000  # rows of all the cells that a task compares at once
PAIRS = 50_000


def _shortest() -> np.ndarray:
    """The 240 shortest points of the lattice."""
    whole = [p for p in itertools.product((-1, 0, 1), repeat=8) if np.abs(p).sum() == 2]
    halves = [p for p in itertools.product((-.5, .5), repeat=8) if sum(x < 0 for x in p) % 2 == 0]
    return np.array(whole + halves, float)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-numbered points with an even sum."""
    near = np.rint(x)
    rest = x - near
    furthest = np.abs(rest).argmax(1)
    rows = np.arange(len(x))
    step = np.where(rest[rows, furthest] >= 0, 1, -1)
    near[rows, furthest] += np.where(near.sum(1) % 2 != 0, step, 0)
    return near


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row."""
    whole, half = _nearest_even(x), _nearest_even(x - .5) + .5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows brought to length 1; scaled first, as squares may overflow."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def cells(units: np.ndarray, table: int) -> np.ndarray:
    """Codes of the cells of each unit vector in one table: first its own,
    then its nearest neighbours."""
    rng = np.random.default_rng(table)
    spots = units @ rng.normal(size=(1024, 8))[np.arange(units.shape[1]) % 1024] * SPREAD
    points = lattice_points(spots)
    steps = _shortest()
    # |spot - point - step|^2 without the part that all steps share
    far = (steps ** 2).sum(1) - 2 * (spots - points) @ steps.T
    near = np.argpartition(far, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
    around = np.concatenate([points[:, None], points[:, None] + steps[near]], axis=1)
    mix = rng.integers(1, 2 ** 62, 8) * 2 + 1
    return ((around * 2).astype(np.int64) * mix).sum(2)


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: vec_id, n_links (other rows with the same label
    and a cosine of at least ``cosine``), component_id (smallest id reachable
    by links, its own included) and kept (the row has that id).

    Rows whose label is null, or whose vector is null, zero or holds null or
    non-finite components, link with nothing. Equal vectors are compared as
    one and counted as many. No pair below ``cosine`` is linked; a few above
    it may not meet."""
    with steps_on_disk(vectors.sparkSession):
        return _linked(vectors, cosine, id_col, vector_col, label_col)


def _linked(vectors: DataFrame, cosine: float, id_col: str, vector_col: str,
            label_col: str) -> DataFrame:
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    key = F.when(usable & F.col("label").isNotNull(),
                 F.sha2(F.to_json(F.struct("label", "vector")), 256))
    rows = rows.withColumn("key", key)
    classes = (rows.filter("key is not null").groupBy("key")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                    F.first("label").alias("label"), F.first("vector").alias("vector"))
               .filter("id is not null").checkpoint())

    def file(batches):
        for batch in batches:
            units = unit_rows(matrix(batch.column(batch.schema.get_field_index("vector"))))
            for table in range(TABLES):
                codes = cells(units, table)
                for place in range(1 + NEIGHBOURS):
                    n = len(codes)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(np.full(n, table, np.int32)),
                         pa.array(codes[:, place]), pa.array(np.full(n, place == 0))],
                        names=[*batch.schema.names, "table", "cell", "own"])

    filed = (classes.select("id", "copies", "label", "vector")
             .mapInArrow(file, classes.select("id", "copies", "label", "vector").schema
                         .add("table", "integer").add("cell", "long").add("own", "boolean")))
    # Very full cells are cut into parts, and every two parts are compared.
    cell = ["label", "table", "cell"]
    full = (filed.groupBy(cell).count().filter(F.col("count") > CELL_ROWS)
            .select(*cell, F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    first, second = F.least("part", "other"), F.greatest("part", "other")
    # A task compares many cells at once.
    batches = max(64, classes.count() * TABLES * (1 + NEIGHBOURS) // BATCH_ROWS)
    place = F.xxhash64(*cell, "first", "second")
    dealt = (filed.join(full, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part).withColumn("other", F.explode(others))
             .withColumn("first", first).withColumn("second", second)
             .select("id", "copies", "vector", "table", "own", "part", place.alias("place"),
                     (F.col("first") != F.col("second")).alias("across"),
                     F.pmod(place, F.lit(batches)).alias("batch")))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("own", "descending"), ("id", "ascending")])
        ids, copies, part, place, own, across = (
            group[c].to_numpy() for c in ("id", "copies", "part", "place", "own", "across"))
        units, table = unit_rows(matrix(group["vector"])), group["table"][0].as_py()
        codes = [cells(units, t) for t in range(table + 1)]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        # Rows that belong to a cell against all that come after them there.
        rows = np.flatnonzero(own)
        after = np.searchsorted(place, place[rows], side="right") - rows - 1
        for a, b in _pairs(rows, after):
            near = (part[a] != part[b]) | ~across[a]  # rows of one part meet elsewhere
            a, b = a[near], b[near]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
            a, b = a[near], b[near]
            root = _roots(root, a, b)
            # A pair is counted where it first meets; if both look into each
            # other's cell, in that of the smaller id.
            new = np.ones(len(a), bool)
            for code in codes[:-1]:
                new &= ~(_looks(code, a, b) | _looks(code, b, a))
            here = codes[-1]
            new &= (here[a, 0] == here[b, 0]) | ~_looks(here, a, b) | (ids[a] < ids[b])
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, root, ids)
        keep = (links > 0) | (lowest[root] != ids)
        return pa.table({"id": ids[keep], "links": links[keep], "root": lowest[root][keep]})

    linked = (dealt.groupBy("table", "batch")
              .applyInArrow(link, "id long, links long, root long").checkpoint())
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("id", "root"))
    found = (classes.select("key", "id", "copies").join(counts, "id", "left")
             .join(groups, "id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.select("vec_id", "key").join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _looks(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows ``a`` look into the own cell of their partner in ``b``."""
    return (codes[a] == codes[b, :1]).any(1)


def _pairs(rows: np.ndarray, after: np.ndarray):
    """Each of ``rows`` with as many following rows as ``after`` says, some
    ten thousand pairs at a time."""
    ends = np.cumsum(after)
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - after[start] + PAIRS)))
        counts = after[start:stop]
        a = np.repeat(rows[start:stop], counts)
        steps = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield a, a + 1 + steps
        start = stop


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the first row of each row's group) after joining the groups
    of the pairs (a, b)."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root
