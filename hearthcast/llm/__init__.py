"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

This package has two kinds of building block. *Column functions* map one column to another and work on any
table. *Table operators* read only their documented input columns and return their own schema; other input
columns are ignored, regardless of name. Nothing else in the library imports this package.
"""
