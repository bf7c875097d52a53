"""Operators that prepare texts for training language models: cleaning, near copies, packing."""
