"""Structured Streaming jobs over raw event files as they arrive."""
