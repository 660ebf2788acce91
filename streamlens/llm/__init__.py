"""Preparing text corpora for language-model training.

Each module holds one operator over a table of texts: duplicates, licences, languages, quality,
token encoding and counts, source mixing and chat formatting. Operators read only the columns
they are told of, so other columns may have any name. ``jobs`` applies them to whole tables.
"""
