"""Upsert jobs that write to the cadastre."""
