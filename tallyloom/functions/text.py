"""Column expressions for tokens and words.

Tokens follow the whitespace-tokenizer rule: maximal runs of characters other
than space, tab, LF, CR and form feed. Vertical tab, no-break space and
zero-width space are not delimiters. Lengths and orderings are in UTF-16 code
units, so a character above U+FFFF counts twice and sorts as its surrogates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, LF, CR, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A word starts with a letter when its first UTF-16 unit is a letter: a
# letter outside the BMP begins with a surrogate, which is not a letter.
LETTER_START_PATTERN = r"^[\p{L}&&[^\x{10000}-\x{10FFFF}]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line``; null for a null line."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def starts_with_letter(c: Column | str) -> Column:
    """True when the first UTF-16 unit of ``c`` is a Unicode letter."""
    return _col(c).rlike(LETTER_START_PATTERN)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as a 64-bit integer.

    An all-ASCII string (as many bytes as characters) has one unit per
    character; only other strings pay for the UTF-16 encoding.
    """
    col = _col(c)
    chars = F.length(col).cast("bigint")
    encoded = F.floor(F.octet_length(F.encode(col, "UTF-16BE")) / 2)
    return F.when(F.octet_length(col) == chars, chars).otherwise(encoded)


def utf16_key(c: Column | str) -> Column:
    """Binary sort key that orders strings by UTF-16 code units."""
    return F.encode(_col(c), "UTF-16BE")


def path_segment(path: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) '/'-separated segment of a path, or null."""
    return F.get(F.split(_col(path), "/"), index)
