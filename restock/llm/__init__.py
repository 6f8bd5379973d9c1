"""Preparing a text corpus for training language models: one module per operation."""
