"""Readers for landed tables.

A landed table is one Parquet dataset per export kind (``sleep_export``,
``fit_files``, ``feed_pages`` ...) holding one row per exported record, with
``athlete_id`` and the ``source_path`` of the landed file. Jobs take the folder
that holds these datasets as an argument.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "sleep_export",
    "hydration_export",
    "vo2max_export",
    "daily_summary_export",
    "paceband_export",
    "fit_files",
    "fit_records",
    "activity_file_bytes",
    "feed_pages",
    "feed_details",
    "plan_requests",
    "plan_responses",
    "workout_edits",
)


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    if name not in LANDED_TABLES:
        raise ValueError(f"unknown landed table {name!r}")
    return spark.read.parquet(landed_path(root, name))


def if_landed(build: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``build`` makes from landed tables, or None where one of them does not exist."""
    try:
        return build()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
