"""Warehouse reports: audience metrics, movie and user similarity, and credits graph analysis."""
