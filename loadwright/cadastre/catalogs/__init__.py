"""Jobs that load into standard catalog tables."""
