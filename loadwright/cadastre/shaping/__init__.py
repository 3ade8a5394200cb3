"""Reading models and aligning them to their target schemas."""
