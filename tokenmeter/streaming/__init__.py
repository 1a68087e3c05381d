"""Structured Streaming jobs that incrementally update the state tables."""
