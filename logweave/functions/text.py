"""Column expressions for splitting text on Unicode white space.

Every expression here is a built-in Spark function, so it runs inside
whole-stage codegen with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as white space when a log line or a lookup answer
# is split into words: the ASCII controls tab, LF, VT, FF, CR, the separators
# U+001C-U+001F, space, NEL, no-break space, ogham space mark, the en quad to
# hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    "\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# A maximal run of characters outside the class above.
WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# The same white-space characters as a plain string, for ``translate``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Leading or trailing white space.
EDGE_SPACE_PATTERN = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"


def as_column(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def words(col: Column | str) -> Column:
    """Split a string into its maximal runs of non-white-space characters.

    An empty or all-space string gives an empty array; NULL stays NULL.
    Tokens keep case, punctuation and non-ASCII characters. Every white-space
    character is first mapped to a plain space with ``translate``, so the
    split needs no regular expression; the empty strings between adjacent
    spaces are then removed.
    """
    spaced = F.translate(as_column(col), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(as_column(col), EDGE_SPACE_PATTERN, "")
