"""Score files: ``user<TAB>item,score`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import plain_decimal
from loomkit.sources.files import require_absent

# User before the first tab; item before the last comma after it; score last.
SCORE_LINE_PATTERN = r"(?s)^([^\t]*)\t(.*),([^,]*)\z"


def score_lines(scores: DataFrame) -> DataFrame:
    """Render scores as ``user<TAB>item,score`` with a plain decimal score."""
    return scores.select(F.concat(
        F.col("user_id"), F.lit("\t"), F.col("item_id").cast("string"), F.lit(","),
        plain_decimal("score")).alias("value"))


def write_scores(scores: DataFrame, path: str) -> None:
    """Write score lines to a new folder; fail if it already exists."""
    require_absent(scores.sparkSession, path)
    score_lines(scores).write.mode("errorifexists").text(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read score lines back into ``user_id, item_id, score``. Only line feeds end a
    line, as a user id may hold carriage returns."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.regexp_extract("value", SCORE_LINE_PATTERN, 1).alias("user_id"),
        F.regexp_extract("value", SCORE_LINE_PATTERN, 2).cast("bigint").alias("item_id"),
        F.regexp_extract("value", SCORE_LINE_PATTERN, 3).cast("double").alias("score"))
