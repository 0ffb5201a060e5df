"""Readers and writers: raw feeds with declared types, curated tables."""
