"""Structured Streaming jobs over the feed of sale lines."""
