"""Exceptions that abort a job before it overwrites any output."""


class JobError(RuntimeError):
    """A job configuration or input error that requires manual intervention."""


class ConfigurationError(JobError):
    """A required setting is missing."""


class NoInputError(JobError):
    """No input was loaded, so continuing would overwrite valid tables with empty ones."""


class IncompleteLoadError(JobError):
    """The rows in the database do not match the rows that were written to it."""


class NotATableError(JobError):
    """A path contains something other than the expected table."""
