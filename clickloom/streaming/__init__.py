"""Structured Streaming implementations of encoding, scoring and monitoring."""
