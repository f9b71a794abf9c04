"""Exception types that callers can handle separately."""


class WardscoreError(Exception):
    """Base class of the errors raised by this package."""


class MissingTableError(WardscoreError):
    """A job's input table does not exist."""


class SchemaMismatchError(WardscoreError):
    """A DataFrame's columns do not match the target table's schema."""


class DuplicateKeyError(WardscoreError):
    """A merge source contains duplicate keys, so the result would be nondeterministic."""


class TooManyRowsError(WardscoreError):
    """Job control data, such as a list of batches, has too many rows to collect to the driver."""


class QualityGateError(WardscoreError):
    """A HARD quality check failed, so publishing is blocked."""
