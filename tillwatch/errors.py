"""Exceptions raised by the jobs."""


class CheckFailed(RuntimeError):
    """A job's output validation or a platform health check failed."""


class ConflictError(RuntimeError):
    """Another job is writing to the store. Nothing was changed; retry the job later."""
