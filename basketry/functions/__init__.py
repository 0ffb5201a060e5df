"""Reusable column-level and table-level building blocks: statistics,
quantiles, rankings and saved intermediate tables."""
