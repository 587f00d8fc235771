"""Broadcasting only what is measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (regions, outlet codes, clients, file versions, client-months)
# are broadcast up to this many rows (tens of MB for narrow metadata rows);
# beyond it the join shuffles instead.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows.

    The count is a small job over the (small) side itself; a larger side is
    returned unmarked so the planner picks a shuffle join for it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
