"""Seeding, resetting and validating the dataset and basket registries."""
