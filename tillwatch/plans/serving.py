"""Serve the merchant segment and anomaly views from a store, with partition pruning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.clock import instant
from tillwatch.operators.anomalies import Detector, merchant_anomalies, recent_failures
from tillwatch.operators.joins import build_key_prefilter
from tillwatch.operators.segments import merchant_segments
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MERCHANTS

# At or above this dimension size, two extra jobs cost less than shuffling all merchants' baselines.
LARGE_DIMENSION_BYTES = 8 * 2**20


def stored_segments(store: Store) -> DataFrame:
    """Segment the stored merchants using the stored daily rollup."""
    return merchant_segments(store.read(MERCHANTS), store.read(DAILY_STATS))


def stored_anomalies(
    store: Store,
    as_of: datetime,
    detector: Detector = Detector(),
    large_book_bytes: int = LARGE_DIMENSION_BYTES,
) -> DataFrame:
    """Return the watchlist at ``as_of`` from that day's events and the preceding week's rollup.

    For a large merchant dimension, the few merchants eligible for scoring are identified first and
    used to prefilter every scan. This optimization does not affect the result.
    """
    events = store.read(EVENTS, since=detector.window_start(as_of).date())
    daily_stats = store.read(DAILY_STATS, since=detector.baseline_start(as_of).date())
    input_dfs = (events, daily_stats, store.read(MERCHANTS))
    if store.folder.size(MERCHANTS.name) >= large_book_bytes:
        eligible_ids = recent_failures(events, as_of, detector).select("merchant_id")
        input_dfs = map(build_key_prefilter(eligible_ids), input_dfs)
    return merchant_anomalies(*input_dfs, as_of, detector)


def read_latest_partitions(store: Store, as_of: datetime) -> DataFrame:
    """Read only the partitions that can contain the latest event at or before ``as_of``.

    Two are enough: the current partition may contain only later rows, but no partition is empty.
    """
    candidate_partitions = [
        start for start in store.partitions(EVENTS) if start <= instant(as_of).date()
    ]
    return store.read(EVENTS, candidate_partitions[-2:])
