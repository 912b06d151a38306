"""Incremental jobs: Structured Streaming over arriving files, resumable from checkpoints."""
