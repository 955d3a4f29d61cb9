"""Operators that prepare text corpora for language-model training: filters, near copies, private data, tokens."""
