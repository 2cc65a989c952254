"""Warehouse-level jobs: the star schema as a whole, loading, publishing and resetting."""
