"""Prefilter a large table by a small set of join keys to reduce downstream work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import checkpoint_dataframe

MAX_BROADCAST_KEYS = 1_000_000
MAX_LISTED_KEYS = 500


def build_key_prefilter(
    keys_df: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    max_pushdown_keys: int = MAX_LISTED_KEYS,
) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free filter that keeps at least the rows matching ``keys_df``.

    The keys, which must include ``merchant_id``, are counted and applied as a broadcast semi join.
    Small key sets are also pushed down to the scan as an ``IN`` predicate, so Parquet can skip other
    merchants' pages. If there are too many keys to broadcast, the filter keeps all rows.
    """
    keys_df = checkpoint_dataframe(keys_df.distinct())
    num_keys = keys_df.count()
    if num_keys > max_broadcast_keys:
        return lambda df: df
    pushdown_filter = F.lit(True)
    if num_keys <= max_pushdown_keys:
        pushdown_filter = F.col("merchant_id").isin(
            {merchant_id for (merchant_id,) in keys_df[["merchant_id"]].collect()}
        )
    return lambda df: df.where(pushdown_filter).join(
        F.broadcast(keys_df), keys_df.columns, "left_semi"
    )
