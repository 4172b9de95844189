"""Structured Streaming jobs: the batch transformations applied to tables as they grow."""
