"""Exceptions for failures that callers can handle."""


class RailtallyError(Exception):
    """Base class for all railtally exceptions."""


class MissingInputError(RailtallyError):
    """Raised when a required table, directory or model artifact is not found."""


class MissingColumnsError(RailtallyError):
    """Raised when an input is missing required columns."""


class EmptyResultError(RailtallyError):
    """Raised when a job produces no output. The stored result is left unchanged."""


class ConfigurationError(RailtallyError):
    """Raised when the Spark session is missing a required setting."""
