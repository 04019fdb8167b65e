"""Jobs: reports, chart datasets, feed selections, quality checks and refreshes.

Each report is a function of serving DataFrames.  Each ``run_*`` function takes a
session and the folder holding the landed tables and returns the job's result.
"""
