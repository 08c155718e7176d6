"""Text rules of the marketplace: trims, empty-to-NULL and length caps.

Form fields are trimmed of Unicode whitespace at both ends and measured in code points.
The migrations trim plain spaces only; ``space_trim`` is that rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a form trim removes: ASCII whitespace, the no-break and typographic spaces,
# line and paragraph separators, the ideographic space and the byte-order mark.
WHITESPACE_CHARS = r"\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
WHITESPACE_CLASS = f"[{WHITESPACE_CHARS}]"
_TRIM_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def form_trim(c: Column) -> Column:
    """Trim Unicode whitespace at both ends."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def space_trim(c: Column) -> Column:
    """Trim plain spaces at both ends."""
    return F.trim(c)


def cut(c: Column, n: int) -> Column:
    """First ``n`` code points."""
    return F.substring(c, 1, n)


def empty_to_null(c: Column) -> Column:
    """NULL for NULL or exactly ''; other text, blanks included, unchanged."""
    return F.when(c != "", c)
