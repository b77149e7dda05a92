"""Structured Streaming jobs over order lines arriving as files."""
