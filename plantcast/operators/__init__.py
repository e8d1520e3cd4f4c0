"""Transformations from raw purchase records to weekly series and their features."""
