"""Operators for preparing language-model training text: sharding, personal data, tokenizing,
web archives, near-duplicates, repeated passages, benchmark leaks, toxicity, embeddings, secrets.

Nothing else in the library imports this subpackage.
"""
