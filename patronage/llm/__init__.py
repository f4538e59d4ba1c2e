"""Prepare text corpora for training language models: filter, deduplicate, tokenize and pack.

Nothing else in the library imports this subpackage.
"""
