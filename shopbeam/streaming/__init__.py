"""Structured Streaming forms of the click jobs."""
