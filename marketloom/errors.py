"""Exceptions that abort a job to prevent incorrect results or data loss."""


class MarketloomError(Exception):
    """Base class for the library's input and output errors."""


class MissingInputError(MarketloomError, FileNotFoundError):
    """An input file or table does not exist."""


class MissingColumnsError(MarketloomError, ValueError):
    """An input is missing required columns."""


class OutputConflictError(MarketloomError, FileExistsError):
    """An output path contains data that was not written by a previous run."""


class IntegrityError(MarketloomError):
    """Stored data failed post-write validation."""


class DuplicateBinEdgesError(MarketloomError, ValueError):
    """The data has too many tied values to produce distinct quantile bin edges."""


class NotConvergedError(MarketloomError):
    """An iterative method did not converge within the maximum number of iterations."""
