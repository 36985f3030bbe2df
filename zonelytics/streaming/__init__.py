"""Incremental jobs: Structured Streaming over the feeds and idempotent delivery merges."""
