"""Corpus preparation for language-model training: one operator per module.

``jobs`` holds the ready-made jobs over a folder of tables; the operators take
and return DataFrames and can be combined freely.
"""
