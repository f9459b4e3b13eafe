"""Structured Streaming jobs over the fact tables."""
