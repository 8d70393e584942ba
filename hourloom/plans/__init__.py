"""Batch jobs that validate their input and publish tables."""
