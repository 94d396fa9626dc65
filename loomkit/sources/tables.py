"""Access to the Parquet input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.session import broadcast_if_small, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan text files, one row per line, as a single ``text`` column."""
    return spark.read.text(list(paths)).withColumnRenamed("value", "text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of text files as ``file_name, line_no, line``, lines counted
    from 1 in each file. LF, CR and CRLF end a line.

    Large files are read in splits by many tasks. Each line is stored with its
    split and its place there, once, and the lines of the splits before give the
    rest of its number. Files in folders ``file_name=<name>`` go by that name,
    others by their full path."""
    names = spark.read.text(path).columns
    named = "file_name" in names
    # A name of digits stays text.
    found = spark.read.schema("value string, file_name string" if named else "value string").text(path)
    stored = scratch_path(spark, "numbered-lines")
    source = F.col("_metadata.file_path")
    (found.select((F.col("file_name") if named else source).alias("file_name"), source.alias("path"),
                  F.col("_metadata.file_block_start").alias("split"),
                  F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
     .write.parquet(stored))
    lines = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return lines.join(broadcast_if_small(splits), ["path", "split"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")
