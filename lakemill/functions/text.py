"""Text cleaning with Python's notion of white space, on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C to U+001F.  Java's (?U)\s is White_Space.
_SPACE = r"[\s\x{1c}-\x{1f}]"
_OUTER_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode and U+001C-U+001F included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Strip white space; an empty result (or a missing value) becomes null."""
    stripped = strip_space(col)
    return F.when(stripped != F.lit(""), stripped)
