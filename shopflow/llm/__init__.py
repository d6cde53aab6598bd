"""Preparing document text for training language models: deduplication, filtering, masking, tokenizing."""
