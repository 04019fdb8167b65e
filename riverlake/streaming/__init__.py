"""Structured Streaming jobs: landing feed records as bronze, and the live latest-reading table."""
