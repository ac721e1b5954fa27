"""Structured Streaming: the resumable pipeline, its ledger and streaming counts."""
