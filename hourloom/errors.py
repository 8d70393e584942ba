"""Exceptions raised for invalid configuration or input data."""


class ConfigurationError(ValueError):
    """A setting is missing, blank or conflicts with another setting."""


class DataValidationError(ValueError):
    """An input sheet is missing required columns or rows."""
