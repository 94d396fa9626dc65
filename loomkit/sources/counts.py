"""Word-count files: ``count<TAB>word`` text lines, count first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.files import require_absent

# A valid line: ASCII digits, one tab, then a non-empty word taken verbatim.
COUNT_LINE_PATTERN = r"(?s)^([0-9]+)\t(.+)\z"


def parse_count_lines(lines: DataFrame, line_col: str = "line",
                      keep: tuple = ("file_name", "line_no")) -> DataFrame:
    """Typed ``cnt, word`` from count lines; malformed lines are dropped,
    as are counts that do not fit a signed 64-bit integer."""
    matched = lines.select(
        *keep,
        F.regexp_extract(line_col, COUNT_LINE_PATTERN, 1).alias("_digits"),
        F.regexp_extract(line_col, COUNT_LINE_PATTERN, 2).alias("word"))
    typed = matched.select(*keep, F.col("_digits").try_cast("bigint").alias("cnt"), "word")
    return typed.filter(F.col("cnt").isNotNull() & (F.col("word") != ""))


def count_lines_text(counts: DataFrame) -> DataFrame:
    """Render ``cnt, word`` rows as ``count<TAB>word`` lines."""
    return counts.select(F.concat(F.col("cnt").cast("string"), F.lit("\t"),
                                  F.col("word")).alias("value"))


def write_word_counts(counts: DataFrame, path: str, single_file: bool = False,
                      order_col: str | None = None) -> None:
    """Write ``count<TAB>word`` lines to a new folder; fail if it exists.

    ``single_file`` writes one part file, sorted by ``order_col`` when given
    (meant for small ranked results such as a top-k list)."""
    spark = counts.sparkSession
    require_absent(spark, path)
    if single_file:
        one = counts.repartition(1)
        if order_col:
            one = one.sortWithinPartitions(order_col)
        out = count_lines_text(one)
    else:
        out = count_lines_text(counts)
    out.write.mode("errorifexists").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``count<TAB>word`` lines back, splitting at the first tab."""
    lines = spark.read.text(path)
    return lines.select(
        F.regexp_extract("value", r"(?s)^([^\t]*)\t(.*)\z", 1).cast("bigint").alias("cnt"),
        F.regexp_extract("value", r"(?s)^([^\t]*)\t(.*)\z", 2).alias("word"),
    ).select("word", "cnt")
