"""Operators that prepare text corpora for language-model training: filter, de-duplicate, protect, format, pack."""
