"""Maintenance jobs that truncate, purge, reload and split parts of the cadastre."""
