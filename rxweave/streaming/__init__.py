"""Restartable Structured Streaming jobs that incrementally update the graph tables."""
