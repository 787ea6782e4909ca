"""Preparing text for language-model training: filtering, deduplication, tokens and packing.

Every operator takes and returns DataFrames. Operators over documents read an id and a text
column only, so further columns, whatever their names, never disturb them.
"""
