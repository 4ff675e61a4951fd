"""Incremental reports over arriving log files with Structured Streaming."""
