"""Structured Streaming jobs over arriving tickets and refusals."""
