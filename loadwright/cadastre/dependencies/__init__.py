"""Dependency analysis between tables and between rows of a self-referencing table."""
