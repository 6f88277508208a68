"""Structured Streaming jobs: incremental staging loads, response preprocessing and listing dedupe."""
