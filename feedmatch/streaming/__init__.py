"""Structured Streaming jobs over landing folders of the two feeds."""
