"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimensions up to this many rows are broadcast; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, counted: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, so the planner falls back to a shuffle join (and AQE may still
    broadcast it once the real size is known).  Where ``df`` is costly to compute,
    ``counted`` is a cheaper table with as many rows, to count instead.
    """
    small = (df if counted is None else counted).limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
