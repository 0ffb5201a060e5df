"""Whole jobs over a folder of raw feeds, one function per report or table."""
