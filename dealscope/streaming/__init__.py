"""Incrementally maintained tables fed by Structured Streaming."""
