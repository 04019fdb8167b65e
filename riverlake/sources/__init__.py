"""Readers and writers at the edges of the pipeline: raw tables, feed envelopes, bronze."""
