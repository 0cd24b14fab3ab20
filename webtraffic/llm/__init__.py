"""Preparing text for language-model training: extraction, filtering, duplicates, tokens, shards.

Every operator takes and returns DataFrames.  ``jobs`` applies them to a
folder of tables, and ``corpus_pipeline`` at the repository top chains five of
them.  Nothing else in the library imports this package.
"""
