"""Structured Streaming jobs over arriving events and user changes."""
