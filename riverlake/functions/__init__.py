"""Column expressions shared by the jobs; all are built-in Spark functions."""

from riverlake.functions.text import id_from_uri, last_segment, station_from_measure, title_case, trim_spaces
from riverlake.functions.times import parse_iso_time, utc_text

__all__ = ["id_from_uri", "last_segment", "station_from_measure", "title_case", "trim_spaces", "parse_iso_time", "utc_text"]
