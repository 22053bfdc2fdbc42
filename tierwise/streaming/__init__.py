"""Structured Streaming jobs that incrementally update predictions, the lookup table and run metrics."""
