"""Exceptions that callers may want to handle separately."""


class NotConvergedError(RuntimeError):
    """An iterative operator reached its iteration limit without converging."""


class IncompleteSaveError(RuntimeError):
    """A saved graph is missing a part, or the job that wrote it never finished."""
