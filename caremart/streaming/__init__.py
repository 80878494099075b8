"""Structured Streaming jobs over delivery folders."""
