"""Structured Streaming forms of intake and promotion, with exactly-once batch outputs."""
