"""Exact Jaccard similarity self-join on word shingles. See `join` for the entry point."""
