"""Operators that prepare documents and embeddings as model training data."""
