"""Link patterns and file-name mapping as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_regex(text: str) -> str:
    """Escape every non-alphanumeric character so ``text`` matches literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def href_pattern(suffix: str = ".csv.gz") -> str:
    """``href="<value>"`` where the value has no double quote and ends in
    ``suffix`` (case-sensitive); group 1 is the value."""
    return 'href="([^"]*' + escape_regex(suffix) + ')"'


def hrefs(html: Column | str, suffix: str = ".csv.gz") -> Column:
    """Array of matching href values, left to right, repeats kept."""
    col = F.col(html) if isinstance(html, str) else html
    return F.regexp_extract_all(col, F.lit(href_pattern(suffix)), 1)


def flat_file_name(url: Column | str) -> Column:
    """The saved-file name of a link: drop the first six characters (code
    points) and turn every '/' into '_'. ``http://a/b`` gives ``_a_b``."""
    col = F.col(url) if isinstance(url, str) else url
    return F.translate(F.substring(col, 7, 1 << 30), "/", "_")
