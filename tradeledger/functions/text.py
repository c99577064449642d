"""Text cleaning and matching that ignores case and accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation used for names and searches: Unicode root collation at primary strength,
# so letter case and accents are ignored ('Cafe' equals 'CAFÉ').
NAME_COLLATION = "UNICODE_CI_AI"

# Leading or trailing run of any Unicode white space, tabs and no-break spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Removes surrounding white space of any Unicode kind (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: str | Column) -> Column:
    """Empty text becomes NULL; anything else loses its surrounding white space.

    A value of white space only therefore becomes the empty string, not NULL.
    """
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(strip_spaces(c))


def normalise_part_number(c: str | Column) -> Column:
    """Part number as looked up: stripped of surrounding white space and upper-cased."""
    return F.upper(strip_spaces(_col(c)))


def name_key(c: str | Column) -> Column:
    """The value under the name collation, for grouping and equi-joins on names."""
    return F.collate(_col(c), NAME_COLLATION)


def contains_ci_ai(c: str | Column, keyword: str) -> Column:
    """Literal substring match ignoring case and accents; NULL never matches.

    ``%`` and ``_`` in the keyword are ordinary characters.
    """
    c = _col(c)
    return F.coalesce(F.contains(name_key(c), F.lit(keyword)), F.lit(False))
