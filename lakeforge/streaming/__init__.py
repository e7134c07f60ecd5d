"""Structured Streaming jobs over landed raw files."""
