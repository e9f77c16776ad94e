"""Preparing text for training language models: quality, near copies, leaks, extraction, packing."""
