"""Structured Streaming jobs over the order, line and profile feeds."""
