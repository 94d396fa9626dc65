"""Bounded-memory estimates: distinct counts with HyperLogLog++ and
frequent words with Spark's frequent-items sketch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.operators import words as W


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, alias: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per ``by`` group.
    ``rsd`` is the relative standard deviation of the estimate."""
    return (df.groupBy(*by)
            .agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias)))


def frequent_items(df: DataFrame, group_col: str, item_col: str, share: float) -> DataFrame:
    """Per group, its size and its frequent items: ``group, n, items``, an
    array of (item, count).

    Every item that makes up more than ``share`` of its group is there, with
    a count that is at most a tenth of ``share * n`` too high. A task keeps
    about ``30 / share`` items per group, whatever it reads; the sketch allows
    a million, so ``share`` is at least 0.00003."""
    most, tracked = math.ceil(2 / share), math.ceil(30 / share)
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{item_col}`, {most}, {tracked})").alias("items"))


def approx_top_common(word_rows: DataFrame, group_col: str, a: str, b: str,
                      k: int = 20, rel_error: float = 0.001) -> DataFrame:
    """Top k common words of groups ``a`` and ``b`` among those that are
    frequent in the smaller group.

    With ``N`` the word count of the smaller group and ``e = rel_error * N``,
    every word beating the exact k-th count by more than ``2e`` is returned,
    since it makes up more than ``2 * rel_error`` of the smaller group. Counts
    are exact: the sketch only names the words that are counted."""
    both = word_rows.filter(F.col(group_col).isin(a, b))
    smaller = frequent_items(both, group_col, "word", 2 * rel_error).orderBy("n", group_col).limit(1)
    named = smaller.select(F.explode("items.item").alias("word"))
    counted = both.join(F.broadcast(named), "word", "left_semi")
    top = W.top_k(W.common_words_tagged(counted, group_col, a, b), k)
    return top.select(F.col("rank").cast("int"), "word", "cnt")
