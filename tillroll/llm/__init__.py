"""Preparing text and vectors for language-model training: search, cleaning, mixing, packing and encoding."""
