"""Preparing text for language-model training: filters, extraction, duplicates, tokens and conversations.

Every operator takes and returns DataFrames. Nothing else in the package imports this
subpackage.
"""
