"""Reusable DataFrame operators: deduplication, station series windows, quantiles,
the refinement stages and the versioned register."""
