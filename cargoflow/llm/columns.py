"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it, also inside lambdas."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, so that different rows which share an id, or have none, stay apart."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
