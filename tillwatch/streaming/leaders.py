"""Incrementally maintain the daily leaderboard of top merchants."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.frames import union_by_name
from tillwatch.operators.history import top_merchants_per_day
from tillwatch.operators.joins import build_key_prefilter
from tillwatch.operators.rollups import daily_rollup
from tillwatch.schemas import LONG, DATE, DOUBLE, STRING, TOTAL_DECIMAL, columns
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import DAILY_STATS, Table
from tillwatch.streaming.sink import (
    DEFAULT_TRIGGER_INTERVAL,
    make_compaction_hook,
    start_batch_sink,
)

MERCHANT_DAY_KEY = ("txn_day", "merchant_id")

# Sorted so that Parquet can skip row groups for days and merchants that are not in a batch.
LEADERBOARD_TOTALS = replace(
    DAILY_STATS, name="leader_totals", sort_by=MERCHANT_DAY_KEY
)
DAILY_LEADERBOARD = Table(
    "daily_leaders",
    columns(
        txn_day=DATE,
        place=LONG,
        merchant_id=STRING,
        volume=TOTAL_DECIMAL,
        txns=LONG,
        failure_rate=DOUBLE,
    ),
    "txn_day",
)


def _build_day_filter(subtotals: DataFrame) -> Column:
    """Build a filter on the days in ``subtotals``, using literals to allow predicate pushdown."""
    days = subtotals.select(F.unix_date("txn_day")).distinct().collect()
    date_literals = ", ".join(f"date_from_unix_date({day})" for (day,) in days)
    return F.expr(f"txn_day IN ({date_literals})" if days else "false")


def stream_top_merchants(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    k: int = 10,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain each day's top ``k`` merchants by successful volume in ``daily_leaders``.

    Each micro-batch appends its subtotals to ``leader_totals``. On the affected days, only
    merchants in the batch can overtake the current leaders, so only those two groups are ranked.
    A day is fully re-ranked only when a negative amount reduces a leader's volume. Do not change
    ``k`` between restarts.
    """

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_totals = tx.append(LEADERBOARD_TOTALS, daily_rollup(batch_df)).read()
        is_batch_day = _build_day_filter(new_totals)
        months = store.partitions_of(DAILY_LEADERBOARD, new_totals)
        leaderboard = store.read(DAILY_LEADERBOARD, months)
        leader_keys = leaderboard.where(is_batch_day).select(*MERCHANT_DAY_KEY)
        needs_full_rerank = _build_day_filter(
            new_totals.where("success_amount < 0").join(
                leader_keys, list(MERCHANT_DAY_KEY), "left_semi"
            )
        )

        stored_totals = store.read(
            LEADERBOARD_TOTALS, store.partitions(LEADERBOARD_TOTALS, months)
        )
        filter_to_candidates = build_key_prefilter(
            new_totals.select(*MERCHANT_DAY_KEY).union(leader_keys)
        )
        totals = union_by_name(
            new_totals,
            stored_totals.where(needs_full_rerank),
            filter_to_candidates(
                stored_totals.where(is_batch_day & ~needs_full_rerank)
            ),
        )
        top_merchants = top_merchants_per_day(totals, k)
        tx.replace(
            DAILY_LEADERBOARD,
            leaderboard.where(~is_batch_day).unionByName(top_merchants),
            months,
        )

    hooks = [make_compaction_hook(store, LEADERBOARD_TOTALS)]
    return start_batch_sink(events, store, checkpoint, write_batch, every, hooks)
