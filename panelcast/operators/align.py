"""Pairing a panel with its market benchmark."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.values import finite_or_null

# A benchmark is one value per bin, so its size is bounded by the calendar
# (about 250 rows a year for daily data). Above this bound the join falls back
# to a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000


def join_small(df: DataFrame, small: DataFrame, on: Sequence[str], how: str, small_rows: int | None,
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join with ``small`` broadcast when its checked row count is within the bound."""
    if small_rows is not None and small_rows <= max_rows:
        small = F.broadcast(small)
    return df.join(small, on=list(on), how=how)


def align_market(panel: DataFrame, market: DataFrame, on: str = "date", market_col: str = "market_returns",
                 market_rows: int | None = None, value: str = "returns") -> DataFrame:
    """Left-join each panel row with the market value of the same ``on`` value.

    Non-finite market values become null, a time missing from the market gives
    null and times only the market has add no rows. ``market`` must have at
    most one row per ``on`` value (see ``check_unique_dates``); pass its row
    count as ``market_rows`` to allow a broadcast join.
    """
    m = market.select(F.col(on), finite_or_null(value).alias(market_col))
    return join_small(panel, m, [on], "left", market_rows)
