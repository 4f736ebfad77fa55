"""Preparing text and embeddings for the training of language models."""
