"""Structured Streaming jobs. Each takes an input stream and storage locations and returns the started query."""
