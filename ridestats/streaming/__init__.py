"""Structured Streaming jobs over arriving API responses and cache files."""
