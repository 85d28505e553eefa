"""Shared parameters of the plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cut-off used when none is given, so results never depend on the clock.
DEFAULT_AS_OF = "2026-07-01T00:00:00Z"

SEASON_KEYS = ["SeriesId", "Season"]
ROUND_KEYS = ["SeriesId", "Season", "Round"]


def as_of_column(as_of: str | None) -> Column:
    """The cut-off instant as a timestamp literal."""
    return F.to_timestamp(F.lit(as_of or DEFAULT_AS_OF))


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round half away from zero on the exact decimal value, as decimal(10, scale)."""
    return F.round(col.cast("decimal(38,12)"), scale).cast(f"decimal(10,{scale})")
