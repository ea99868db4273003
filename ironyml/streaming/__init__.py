"""Structured Streaming jobs: scoring texts as they arrive and running counts."""
