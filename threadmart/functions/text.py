"""Text cleaning, tokenization and URL parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A term is a run of at least three letters or decimal digits, in any script.
TERM_PATTERN = r"[\p{L}\p{Nd}]{3,}"


def trim_to_null_sql(column: str) -> str:
    """Build SQL that trims leading and trailing whitespace and converts empty strings to null."""
    escaped = "".join(f"\\u{ord(char):04x}" for char in WHITESPACE)
    return f"nullif(btrim({column}, '{escaped}'), '')"


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def web_link(url: Column | str) -> Column:
    """Normalize an HTTP(S) URL to lowercase without its query or fragment; null for any other input."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^https?://[^?#]*", 0), F.lit(""))


def web_host(url: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without the port or leading 'www.'; null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(url), r"^https?://(?:www\.)?+([^/?#:]*)", 1), F.lit("")
    )
