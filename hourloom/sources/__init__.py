"""Readers and writers for text sheets, sheet exports, stored tables and scratch storage."""
