"""Surrogate key generation and key space reports."""
