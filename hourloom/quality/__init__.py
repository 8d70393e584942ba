"""Data-quality checks for data that the monthly report silently drops, zeroes or double-counts."""
