"""Errors for problems that a user can fix."""


class MissingInputError(FileNotFoundError):
    """A required file, folder or saved model does not exist."""


class UnusableDataError(ValueError):
    """The input exists, but the job cannot process its contents."""
