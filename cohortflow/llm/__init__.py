"""Operators that clean, deduplicate, tokenize and mix large text corpora."""
