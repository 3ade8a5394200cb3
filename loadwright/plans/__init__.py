"""Jobs that modify a target schema. Each job's changes are published atomically."""
