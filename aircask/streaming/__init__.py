"""Structured Streaming drains of delivered files and archive objects."""
