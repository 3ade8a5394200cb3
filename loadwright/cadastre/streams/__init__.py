"""Streaming loads and reports."""
