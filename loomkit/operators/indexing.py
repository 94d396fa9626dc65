"""Dense 1-based row numbers in a global order without funnelling rows
through one task: range-partition, number rows within each partition,
then add the sizes of the preceding partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import ensure_checkpoint_dir

# monotonically_increasing_id: the partition above these bits, the row below.
ROW_BITS = 33


def with_row_number(df: DataFrame, order: Sequence, col: str = "rn",
                    partitions: int | None = None) -> DataFrame:
    """Add ``col`` = 1-based position of each row in ``order``. The order
    must be total (end in a unique column) for the numbers to be defined."""
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Written to the checkpoint folder so that the partition sizes and the
    # numbered rows come from one materialized copy, even if executors are
    # lost and partitions recomputed.
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_id", ROW_BITS)
    offsets, total = [], 0
    for pid, count in sorted(placed.groupBy(part).count().collect()):
        offsets.append((pid, total))
        total += count
    before = df.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(col, F.col("_before") + 1 + F.col("_id").bitwiseAND((1 << ROW_BITS) - 1))
            .drop("_part", "_before", "_id"))
