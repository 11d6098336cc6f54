"""Structured Streaming jobs. Each builds a writer that `runner` starts with a checkpoint."""
