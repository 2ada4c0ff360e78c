"""Structured Streaming jobs over the rating message stream."""
