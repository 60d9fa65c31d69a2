"""Text cleaning for display columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space folded by the cleaner: ASCII controls tab to carriage return,
# space, and the Unicode space separators, line and paragraph separators and
# the byte-order mark.
WHITESPACE_CLASS = ("[\\t\\n\\x{0B}\\f\\r \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
                    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+")


def clean_text(s: Column) -> Column:
    """Null to '', each run of white space to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(s, F.lit("")), WHITESPACE_CLASS, " "))
