"""Operators that prepare text corpora for training language models, with their queries."""
