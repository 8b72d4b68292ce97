"""Interval arithmetic over validity bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def intersect_start(*starts: Column) -> Column:
    """Latest start of several intervals; NULL inputs are skipped."""
    return F.greatest(*starts) if len(starts) > 1 else starts[0]


def intersect_end(*ends: Column) -> Column:
    """Earliest end of several intervals; NULL inputs are skipped. No emptiness check."""
    return F.least(*ends) if len(ends) > 1 else ends[0]
