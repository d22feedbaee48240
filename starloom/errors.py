"""Exception types for each pipeline phase."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised when a Spark job fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class StarloomError(Exception):
    """Base class for all Starloom errors."""


class StorageError(StarloomError):
    """A table or folder is missing, or a new version could not be published."""


class StagingError(StarloomError):
    """A delivered file can't be staged."""


class InvalidInputError(StarloomError):
    """An input table is empty or is missing required columns."""


class ReconcileError(StarloomError):
    """A cleaning job failed while the reconcile phase was running in fail-fast mode."""


class LoadError(StarloomError):
    """A warehouse load was aborted; the published tables are unchanged."""


class MissingKeysError(LoadError):
    """A strict load found sales without a product, customer, seller or purchase date."""

    def __init__(self, blocking_rows: int):
        super().__init__(f"{blocking_rows} fact rows miss a mandatory dimension key")
        self.blocking_rows = blocking_rows


class EmptyResultError(LoadError):
    """A load would have overwritten a published table with an empty one."""


class OrphanedSalesError(LoadError):
    """A load would have left sales with foreign keys that match no dimension row."""

    def __init__(self, orphan_rows: int):
        super().__init__(f"{orphan_rows} sales would point to missing dimension rows")
        self.orphan_rows = orphan_rows
