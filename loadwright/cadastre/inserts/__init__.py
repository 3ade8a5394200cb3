"""Single-table append and overwrite jobs."""
