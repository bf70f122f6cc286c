"""Structured Streaming queries over the payment change stream."""
