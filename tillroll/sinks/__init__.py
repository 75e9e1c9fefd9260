"""Keyed tables and published datasets."""
