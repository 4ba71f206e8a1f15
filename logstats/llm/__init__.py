"""Operators that prepare text collections for training language models: scoring, filtering, matching and packing."""
