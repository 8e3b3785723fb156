"""Byte-level helpers that the scans and sinks call inside their tasks."""
