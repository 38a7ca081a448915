"""Structured Streaming jobs that load landed files exactly once."""
