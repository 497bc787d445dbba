"""Intermediate results written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargoflow.session import written


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The result has no lineage, so a lost executor costs a re-read of files
    instead of a rerun, and every later use sees the same rows.  Such tables
    stay until the job's folder is cleared, so they are packed tightly.
    """
    return written(df, name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, prefixed with underscores until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
