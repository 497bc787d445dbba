"""Shared helpers and default parameters of the ready-made reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cargoflow.session import job_dir
from cargoflow.sources.tables import read_table

# Reference date for ages and fills in the reports that need one.
REPORT_AS_OF = dt.date(2026, 1, 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def out_dir(spark: SparkSession, name: str) -> str:
    return job_dir(spark, name)


def sql_round_half_up_ratio(num_decimal: str, den: str, digits: int = 2) -> str:
    """SQL (DuckDB dialect) for round-half-up(num / den, digits) computed exactly in integers.

    ``num_decimal`` must be a DECIMAL(38,6) expression; the ratio is formed in
    millionths so no binary floating point enters the rounding.
    """
    x = f"CAST(({num_decimal}) * 1000000 AS HUGEINT)"
    d = f"(CAST({den} AS HUGEINT) * {10 ** (6 - digits)})"
    return (
        f"(CASE WHEN {den} = 0 THEN NULL WHEN {x} >= 0 THEN (2 * {x} + {d}) // (2 * {d}) "
        f"ELSE -((-2 * {x} + {d}) // (2 * {d})) END) / {10.0 ** digits}"
    )
