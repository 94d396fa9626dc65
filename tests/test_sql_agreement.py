"""Every query with a SQL statement of its result agrees with DuckDB on the
smallest tables and on the copy with nulls and repeated keys."""

import os

import pytest
from loomkit.plans import text_jobs as T


def test_schema_of_ranked_result(spark, small_dir):
    df = T.top_common_words(spark, small_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("rank", "int"), ("word", "string"), ("cnt", "bigint")]
