"""Incremental jobs on Structured Streaming: feed rows and mail as they land."""
