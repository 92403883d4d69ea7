"""Operators that prepare text corpora and conversations for language-model training."""
