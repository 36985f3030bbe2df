"""Composite jobs: the zone fact table, the reports built on it and their publication."""
