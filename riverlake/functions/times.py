"""Reading feed time text as timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverlake.functions.text import ColumnOrName, _col

MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_iso_time(c: ColumnOrName) -> Column:
    """ISO-8601 text as a timestamp: ``Z`` or an offset is honoured, zoneless text is UTC
    (the session zone), fractions are kept; null, empty or unparseable text gives null, as does
    text without a full date (a bare time would otherwise fall on today)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp"))


def utc_text(c: ColumnOrName) -> Column:
    """A timestamp as UTC text with microseconds, e.g. ``2024-01-02 03:04:05.000000``."""
    return F.date_format(_col(c), MICROS_FORMAT)
