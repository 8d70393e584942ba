"""Attendance and time reporting on Spark."""
