"""Cheap estimates for planning a load."""
