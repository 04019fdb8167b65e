"""Text cleaning used by every refinement step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing space characters only; tabs and newlines stay."""
    return F.trim(_col(c))


def title_case(c: ColumnOrName) -> Column:
    """Trim spaces, lower-case, then capitalise the first letter of each space-separated word.

    ``' stoke-on-TRENT '`` becomes ``'Stoke-on-trent'``; null stays null.
    """
    return F.initcap(F.trim(_col(c)))


def last_segment(c: ColumnOrName) -> Column:
    """Text after the last ``/`` of a URI (the whole text when there is none)."""
    return F.substring_index(_col(c), "/", -1)


def station_from_measure(c: ColumnOrName) -> Column:
    """Station reference of a measure URI: its last segment up to the first ``-``."""
    return F.substring_index(F.substring_index(_col(c), "/", -1), "-", 1)


def id_from_uri(c: ColumnOrName) -> Column:
    """Identifier of an ``@id`` URI: its last segment, the empty string when the URI is missing."""
    return F.substring_index(F.coalesce(_col(c), F.lit("")), "/", -1)
