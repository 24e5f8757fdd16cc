"""Operators that prepare text, web archives and embeddings as training data."""
