"""Raw ``user,item,rating`` lines: validation, typed parsing, quarantine
of malformed lines and per-file delivery reports.

A line is split at every comma with trailing empty fields dropped. It is
valid when at least three fields remain, field 2 is an optional sign and
ASCII digits within the signed 32-bit range, and field 3, trimmed of
characters up to U+0020, is a finite decimal number. Field 1 is the user,
verbatim; fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.tables import read_numbered_lines

ITEM_PATTERN = r"^[+-]?[0-9]+\z"
RATING_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
CONTROL_OR_SPACE = r"[\x00-\x20]"
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

REASONS = ("blank", "too_few_fields", "bad_item", "bad_rating")


def _fields(line: Column) -> Column:
    # Dropping trailing commas first leaves the same leading fields as a
    # split that discards trailing empty strings.
    return F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)


def with_validation(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` (null unless valid) and
    ``reason`` (null for a valid line, else the first failing check)."""
    line = F.col(line_col)
    fields = _fields(line)
    f2 = F.get(fields, 1)
    f3 = F.regexp_replace(F.get(fields, 2),
                          f"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+\\z", "")
    item = F.when(f2.rlike(ITEM_PATTERN), f2.try_cast("bigint"))
    item_ok = item.isNotNull() & item.between(INT32_MIN, INT32_MAX)
    rating = F.when(f3.rlike(RATING_PATTERN), f3.try_cast("double"))
    rating_ok = rating.isNotNull() & (F.abs(rating) != F.lit(float("inf")))
    reason = (F.when(line.rlike(f"^{CONTROL_OR_SPACE}*\\z"), F.lit("blank"))
              .when(F.size(fields) < 3, F.lit("too_few_fields"))
              .when(~item_ok, F.lit("bad_item"))
              .when(~rating_ok, F.lit("bad_rating")))
    return lines.select(
        "*",
        F.get(fields, 0).alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        reason.alias("reason"))


def parse_rating_lines(lines: DataFrame, keep: tuple = ("file_name", "line_no")) -> DataFrame:
    """Typed ``user_id, item_id, rating`` of the valid lines, repeats kept."""
    v = with_validation(lines)
    return (v.filter(F.col("reason").isNull())
            .select(*keep, "user_id", "item_id", "rating"))


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines, verbatim, with the first failing check."""
    v = with_validation(lines)
    return (v.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def rating_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid and invalid lines, and deliveries (lines
    numbered 1, so a file delivered twice counts two)."""
    v = with_validation(lines)
    return (v.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid"),
        F.count(F.when(F.col("line_no") == 1, 1)).alias("deliveries")))


def dedupe_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): repeated deliveries of a file carry
    identical rows, so any one of them stands for all."""
    return (lines.groupBy("file_name", "line_no")
            .agg(F.first("line").alias("line")))


class MalformedRatingLine(ValueError):
    """Raised by the strict loader for the first malformed line it finds."""


def require_all_valid(lines: DataFrame) -> None:
    """Fail when any line is malformed, naming one offending file and line."""
    bad = quarantine_rating_lines(lines).limit(1).collect()
    if bad:
        r = bad[0]
        raise MalformedRatingLine(
            f"malformed rating line {r['file_name']}:{r['line_no']} "
            f"({r['reason']}): {r['line']!r}")


def read_rating_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Raw rating lines as ``file_name, line_no, line``, from a folder of
    headerless text files (``text=True``) or a Parquet table with those columns."""
    if text:
        return read_numbered_lines(spark, path)
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def read_ratings(spark: SparkSession, path: str, text: bool = True, strict: bool = False) -> DataFrame:
    """Typed ``user_id, item_id, rating`` of the well-formed lines of rating
    files. Malformed lines are left out (see ``quarantine_rating_lines``); a
    ``strict`` load fails on them, naming the file and line of one."""
    lines = read_rating_lines(spark, path, text)
    if strict:
        require_all_valid(lines)
    return parse_rating_lines(lines, keep=())
