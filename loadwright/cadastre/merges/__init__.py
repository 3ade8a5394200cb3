"""Read-only merges, upsert previews and change logs."""
