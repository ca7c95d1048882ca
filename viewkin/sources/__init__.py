"""Data sources and sinks: history files, stored tables, streams and scratch storage."""
