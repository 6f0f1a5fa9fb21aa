"""Incremental forms of the panel jobs."""
