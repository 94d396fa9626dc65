"""Licence notices found by looking up the digest of whole canonical texts.

A text and each of its lines are brought to one canonical form (case,
punctuation, copyright lines and equivalent spellings do not count), hashed
and joined to the digests of known notices. Built from SQL functions only.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common short notices by SPDX identifier; callers may pass their own table.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0."),
    # The line that opens the licence's header in source files.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]
# Licences that a line "SPDX-License-Identifier: ..." may name, besides those above.
TAGGED = ["AGPL-3.0", "BSL-1.0", "EPL-2.0", "ISC", "LGPL-2.1", "Unlicense", "Zlib"]
# Full licences, without titles where these vary; files are named by SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"
TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
          "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License",
                           'BSD 2-Clause "Simplified" License'],
          "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License",
                           'BSD 3-Clause "New" or "Revised" License'],
          "ISC": ["ISC License", "The ISC License"],
          "Zlib": ["zlib License", "The zlib License"]}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Spellings that licence matching treats as equal.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense",
             "organisation": "organization", "authorised": "authorized",
             "favour": "favor", "honour": "honor", "noncommercial": "non commercial",
             "v2": "version 2", "v3": "version 3", "https": "http",
             "owner": "holder", "owners": "holders"}
# Lines of licence prose may begin with the word copyright or with item (c), too.
COPYRIGHT = (r"[^\p{L}\p{N}\n]*(?:copyright\b(?!\s+(?:notices?|holders?|owners?|laws?|licen[cs]es?|"
             r"permission|interest|disclaimer|statement|status|treaty|rights?|and|or|on|in|"
             r"the\s+(?:software|library))\b)|\(c\)(?!\s+you\b)(?-i:\s*[\p{Lu}\p{N}<\[{])|©)")
COPYRIGHT_LINE = rf"(?im)^{COPYRIGHT}[^\n]*$"
# What ends a copyright statement within its line: a sentence end, but not that of an
# initial, or the opening of a notice.
BREAK = (r"(?i)(?<!\b\p{L})[.;!?]+\s+|[^\p{L}\p{N}]+(?=all\s+rights\s+reserved\b|this\s+(?:work|project)\s+is\b|"
         r"(?<!\bis\s)(?:released|licen[cs]ed)\s+under\b)")
STATEMENT = rf"(?i)^{COPYRIGHT}[^\n]*?(?:{BREAK})"
# The BSD licences may name the holder in their last condition.
ENDORSEMENT = "neither the name of .{1,200}? nor the names of (?:its|the) contributors"


def canonical_text(text: Column) -> Column:
    """Lower-case words with single spaces: no punctuation, no copyright
    lines, one spelling."""
    words = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    words = F.concat(F.lit(" "), F.regexp_replace(words, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.regexp_replace(F.trim(F.regexp_replace(words, " +", " ")), ENDORSEMENT,
                            "neither the name of the holder nor the names of its contributors")


def _notice_lines(text: Column) -> Column:
    """The lines of a text; of copyright lines, what follows the statement,
    sentence by sentence."""
    lines = F.split(text, "\n")
    return F.when(text.rlike(COPYRIGHT_LINE), F.flatten(F.transform(lines, lambda line: F.when(
        line.rlike(COPYRIGHT_LINE), F.slice(F.split(line, BREAK), 2, 1 << 30))
        .otherwise(F.array(line))))).otherwise(lines)


def full_licenses() -> list[tuple[str, str]]:
    """(license, text) of the common full licences in their usual forms: with
    and without title, list numbers and the appendix after the terms."""
    rows = []
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        forms = [text]
        if END_OF_TERMS in text:
            terms = text[:text.index(END_OF_TERMS)]
            forms += [terms, terms + END_OF_TERMS]
        if path.stem in TITLES:
            forms.append(re.sub(r"(?m)^\s*(\d\.|\*)\s", "", text))
            forms = [f"{title}\n{reserved}\n{form}" for title in ["", *TITLES[path.stem]]
                     for reserved in ("", "All rights reserved.") for form in forms]
        rows += [(path.stem, form) for form in forms]
    return rows


def identifier_lines() -> list[tuple[str, str]]:
    """(license, text) of the lines that name a licence by its SPDX identifier.
    GNU licences are also named with "only" or "or later"."""
    names = {name for name, _ in NOTICES if not name.startswith("LicenseRef")} | set(TAGGED)
    return [(name, f"SPDX-License-Identifier: {name}{form}") for name in sorted(names)
            for form in (["", "+", "-only", "-or-later"] if "GPL" in name else [""])]


def known_notices(spark: SparkSession) -> DataFrame:
    """The built-in table of notices and full licences: license, text."""
    return spark.createDataFrame(NOTICES + identifier_lines() + full_licenses(),
                                 "license string, text string")


def scan_licenses(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document: doc_id, licenses (sorted names of the notices found,
    without repeats), n_notices (lines and whole texts that are notices) and
    whole_text (the text as a whole is a known notice or licence).

    ``notices`` has the columns license and text. Documents without a match,
    null and empty texts have an empty list. Copyright statements match
    nothing; notices behind them on their line count like lines. One row
    comes back for each input row."""
    digest = F.sha2(F.col("canonical"), 256)
    known = (notices.select("license", canonical_text(F.col("text")).alias("canonical"))
             .filter("canonical != ''")
             .groupBy(digest.alias("digest")).agg(F.min("license").alias("license")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows are numbered first, so that repeated ids stay apart.
    # A text of one line is looked up whole, without the copyright statement it may begin with.
    several = text.contains("\n")
    whole = F.when(several, text).otherwise(F.regexp_replace(text, STATEMENT, ""))
    lines = _notice_lines(text)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.when(several | (F.size(lines) > 1), F.concat(F.array(whole), lines))
                       .otherwise(F.array(whole)).alias("units"))
    units = rows.select("row", "doc_id", F.posexplode("units").alias("at", "unit"))
    found = (units.select("doc_id", "row", "at", canonical_text(F.col("unit")).alias("canonical"))
             .withColumn("digest", digest).drop("canonical").join(known, "digest", "left"))
    return (found.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.count("license").alias("n_notices"),
        F.coalesce(F.bool_or(F.col("license").isNotNull() & (F.col("at") == 0)),
                   F.lit(False)).alias("whole_text")).drop("row"))
