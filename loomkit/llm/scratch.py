"""Disk use of operators that run as several queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from loomkit.session import ensure_checkpoint_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def steps_on_disk(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go when it ends. Steps
    that later ones read must be checkpointed."""
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)
