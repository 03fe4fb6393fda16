"""Materializes intermediate tables in the shared folder.

Every operator writes the result of each step to a table. Losing an executor then costs only the tasks of
the current step, and the shuffle files of a completed step are no longer needed, so they are deleted immediately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spillgate.session import session_settings
from spillgate.sinks.folders import OwnedFolder, write_scratch

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Most columns are hashes, so the writer would build a dictionary only to fall back to plain encoding.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and read it back. The files last until the process exits, so results can depend on them."""
    return _write(df).read(df.schema)


class Workspace:
    """Context manager that stores temporary tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[OwnedFolder] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.pop().remove()

    def store(self, df: DataFrame) -> DataFrame:
        self._folders.append(_write(df))
        return self._folders[-1].read(df.schema)


def _write(df: DataFrame) -> OwnedFolder:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_scratch(df, **_WRITE_OPTIONS)
