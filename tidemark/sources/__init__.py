"""Readers for the log and its companion tables, topic scans and sinks."""
