"""Telling a folder that does not exist yet from one that cannot be read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its path does not exist. Every other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
