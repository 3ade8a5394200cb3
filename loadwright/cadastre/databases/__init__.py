"""Jobs that load into a relational database."""
