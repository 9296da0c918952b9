"""Exceptions and warnings raised by pipeline jobs."""

from collections.abc import Mapping


class PipelineError(Exception):
    """A job cannot start or complete with the given data."""


class MissingInputError(PipelineError):
    """A required file or table is missing or empty."""


class MissingColumnsError(PipelineError):
    """An input's header is missing required columns."""

    def __init__(self, source: str, names: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(names)}")
        self.names = names


class UnreadableFilesError(PipelineError):
    """An input contains unreadable files, so none of it is loaded."""

    def __init__(self, reasons: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{name}: {reason}" for name, reason in sorted(reasons.items()))
        )


class RejectedRowsError(PipelineError):
    """A strict load found rows that cannot be cast to the expected types."""


class WriterConflictError(PipelineError):
    """A table is owned by another type of job, and writing to it would duplicate or overwrite that job's rows."""


class ExportError(PipelineError):
    """Some documents in an export cannot be stored."""


class DataProblem(UserWarning):
    """A job completed, but a data quality check failed or rows were rejected.

    The job still returns its result, which describes the problem. The CLI then exits with status 2;
    in Python, use ``warnings.simplefilter("error", DataProblem)`` to raise it as an exception.
    """


def first_line(error: Exception) -> str:
    """Return the first line of an error message, omitting the query plan or stack trace that Spark appends."""
    cause = getattr(error, "java_exception", None)
    message = cause.toString() if cause else str(error) or type(error).__name__
    return message.strip().partition("\n")[0]
