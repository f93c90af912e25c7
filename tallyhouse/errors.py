"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job's input, output or configuration is invalid."""


class BadLineError(JobError):
    """A feed contains lines that do not match its layout."""


class InvalidPatternError(JobError):
    """A skip pattern is not a valid Java regular expression."""


class LookupMissError(JobError):
    """Rows reference ids that are missing from the lookup table."""


class OutputError(JobError):
    """Writing to the output path would overwrite or conflict with existing data."""
