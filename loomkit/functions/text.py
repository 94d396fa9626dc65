"""Tokenizers and text formatting as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-count delimiters: space, tab, LF, CR and form feed. Vertical tab and
# no-break space are word characters here.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Clustering tokenizer delimiters: each single space, tab, LF, vertical tab,
# form feed or CR (the whitespace class of Java regular expressions).
TOKEN_DELIMITER = r"[ \t\n\x0B\f\r]"


def words(text: Column | str) -> Column:
    """Array of the maximal runs of non-delimiter characters, in order.
    Case and punctuation are kept; empty or blank text gives []."""
    return F.regexp_extract_all(F.coalesce(F.col(text) if isinstance(text, str) else text,
                                           F.lit("")),
                                F.lit(WORD_PATTERN), 0)


def tweet_tokens(text: Column | str) -> Column:
    """Lower-case the text and split it at every single whitespace character.

    Leading and repeated whitespace give empty tokens, trailing empty tokens
    are dropped, empty text gives [''] and whitespace-only or null text [].
    """
    col = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(col)
    stripped = F.regexp_replace(lowered, TOKEN_DELIMITER + "+\\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(col.isNull(), empty)
            .when(lowered == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, TOKEN_DELIMITER, -1)))


def plain_decimal(x: Column | str) -> Column:
    """Format a double as a plain decimal that parses back to the same value.

    Spark prints doubles like Java (shortest round-trip digits) but switches
    to scientific notation below 1e-3 and from 1e7; those cases are rewritten
    by moving the decimal point. Whole numbers end in '.0'.
    """
    col = F.col(x) if isinstance(x, str) else x
    s = col.cast("string")
    mant = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)\z", 0)
    sign = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)\z", 1)
    lead = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)\z", 2)
    frac_raw = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)\z", 3)
    frac = F.regexp_replace(frac_raw, "0+\\z", "")
    exp = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)\z", 4).cast("int")
    flen = F.length(frac)
    # Positive exponent: shift the point right by ``exp`` digits.
    pos_short = F.concat(sign, lead, frac, F.repeat(F.lit("0"), exp - flen), F.lit(".0"))
    pos_long = F.concat(sign, lead, frac.substr(F.lit(1), exp), F.lit("."),
                        frac.substr(exp + 1, flen - exp))
    # Negative exponent: pad with zeros after '0.'.
    neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    sci = (F.when(exp >= 0, F.when(flen <= exp, pos_short).otherwise(pos_long))
           .otherwise(neg))
    return F.when(mant == "", s).otherwise(sci)
