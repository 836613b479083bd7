"""Exceptions raised by jobs."""


class VerificationError(RuntimeError):
    """Raised when a post-write check finds that a job's output does not match its input."""
