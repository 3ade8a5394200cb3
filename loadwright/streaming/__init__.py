"""Incremental loads from Structured Streaming sources into a target schema."""
