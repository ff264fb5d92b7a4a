"""Operators for preparing language-model training data: packing, deduplication, scoring,
filtering and mixing of text documents. Nothing else in the library imports this package."""
