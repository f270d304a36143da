"""Text helpers for user-supplied values: trimming, blanks, digit filters, length cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, Unicode-aware: every White_Space character plus the
# four ASCII separators (U+001C to U+001F) that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim(c: Column | str) -> Column:
    """Remove white space (Unicode) at both ends.  Spark's ``trim`` strips only spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming."""
    t = trim(c)
    return t.isNull() | (t == "")


def cut(c: Column | str, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(c), 1, n)


def digits_as_long(c: Column | str) -> Column:
    """A text that is all ASCII digits as a bigint; anything else gives NULL (no filter)."""
    s = _col(c)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))
