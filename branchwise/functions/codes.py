"""Text tests that tolerate the feeds' case and padding.

Branch codes and status codes arrive in mixed case and with stray spaces, so codes are
compared after trimming and upper-casing.  Mart line descriptions keep their leading
text but may carry trailing spaces, so they are compared after a right trim, ignoring
case.  A NULL never matches and never passes a negative test either, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def branch_code(c: Column | str) -> Column:
    """The canonical form of a branch or status code: trimmed, upper case."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def code_in(c: Column | str, *values: str) -> Column:
    """True when the code equals one of ``values``, ignoring case and surrounding spaces."""
    return branch_code(c).isin([v.strip().upper() for v in values])


def code_is_not(c: Column | str, value: str) -> Column:
    """True when the code is present and differs from ``value`` (NULL gives NULL)."""
    return branch_code(c) != value.strip().upper()


def label_in(c: Column | str, *values: str) -> Column:
    """True when the label equals one of ``values``, ignoring case and trailing spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col)).isin([v.rstrip().lower() for v in values])


def contains_ci(c: Column | str, fragment: str) -> Column:
    """True when the text contains ``fragment`` in any case (NULL gives NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(col).contains(fragment.upper())


def starts_ci(c: Column | str, prefix: str) -> Column:
    """True when the text starts with ``prefix`` in any case (NULL gives NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(col).startswith(prefix.upper())
