"""riverlake: a PySpark lakehouse for river-level and flood-warning monitoring feeds.

Raw feed records are landed as bronze JSON, refined into silver and gold tables,
turned into serving tables with time-series and risk features, and summarised by
station, warning, geographic and data-quality reports. Every step is a function
from DataFrames to a DataFrame so that Catalyst plans each job as a whole.
"""

__all__ = ["session"]
