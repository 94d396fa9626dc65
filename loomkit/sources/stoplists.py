"""Stop lists: one is split into whitespace-separated entries (used by the
word counts), the other takes every line verbatim (used by clustering)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import words

WORDCOUNT_LIST = "wordcount"
CLUSTER_LIST = "cluster"


def split_stop_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct whitespace-separated entries of stop-list lines, case kept."""
    return (lines.select(F.explode(words(line_col)).alias("word"))
            .distinct())


def verbatim_stop_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct lines taken verbatim as entries (spaces and case kept)."""
    return lines.select(F.col(line_col).alias("word")).distinct()


def wordcount_stop_words(stop_lists: DataFrame) -> DataFrame:
    """The word-count stop list from a ``stop_lists`` table."""
    return split_stop_words(stop_lists.filter(F.col("list_name") == WORDCOUNT_LIST))


def cluster_stop_words(stop_lists: DataFrame) -> DataFrame:
    """The clustering stop list from a ``stop_lists`` table."""
    return verbatim_stop_words(
        stop_lists.filter(F.col("list_name") == CLUSTER_LIST).filter(F.col("line").isNotNull()))


def read_stopwords(spark: SparkSession, path: str, split: bool = True) -> DataFrame:
    """Load a stop-word text file, split on whitespace or one entry per line."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return split_stop_words(lines) if split else verbatim_stop_words(lines)
