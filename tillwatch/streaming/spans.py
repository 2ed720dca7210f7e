"""Time ranges covered by a micro-batch, used to prune a stream's reads of stored data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import DAY, MINUTE
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Table

STEP_SECONDS = 10 * MINUTE

# Caps the predicate size. Above this limit the closest ranges are merged, so more data is read.
MAX_TIME_RANGES = 64


@dataclass(frozen=True)
class Spans:
    """Half-open time ranges ``[start, end)`` in epoch seconds."""

    bounds: list[tuple[int, int]]

    @classmethod
    def around(
        cls, df: DataFrame, time_column: str, max_spans: int = MAX_TIME_RANGES
    ) -> Spans:
        """Build ranges covering ``df``. Collects one row per distinct ten-minute bucket."""
        buckets_df = (
            df.select(F.floor(F.unix_seconds(time_column) / STEP_SECONDS))
            .dropna()
            .distinct()
        )
        buckets = sorted(bucket for (bucket,) in buckets_df.collect())
        gaps = [
            (left, right)
            for left, right in zip(buckets, buckets[1:])
            if right > left + 1
        ]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_spans - 1]
        )
        boundaries = [
            *buckets[:1],
            *(bucket for gap in largest_gaps for bucket in gap),
            *buckets[-1:],
        ]
        bucket_ranges = zip(boundaries[::2], boundaries[1::2])
        return cls(
            [
                (first * STEP_SECONDS, (last + 1) * STEP_SECONDS)
                for first, last in bucket_ranges
            ]
        )

    def widened(self, seconds_before: int, seconds_after: int) -> Spans:
        """Return a copy with each range padded by the given number of seconds on each side."""
        return Spans(
            [
                (start - seconds_before, end + seconds_after)
                for start, end in self.bounds
            ]
        )

    def hold(self, time_column: str) -> Column:
        """Return a pushdown-compatible predicate that ``time_column`` falls in any range."""
        predicates = (
            f"{time_column} >= timestamp_seconds({start}) AND {time_column} < timestamp_seconds({end})"
            for start, end in self.bounds
        )
        return F.expr(" OR ".join(predicates) or "false")

    def read(self, store: Store, table: Table) -> DataFrame:
        """Read the stored rows within these ranges, scanning only the overlapping partitions."""
        table = store.table(table)
        date_ranges = [
            (table.partition_of(_epoch_to_utc_date(start)), _epoch_to_utc_date(end - 1))
            for start, end in self.bounds
        ]
        overlapping_partitions = [
            partition_start
            for partition_start in store.partitions(table)
            if any(first <= partition_start <= last for first, last in date_ranges)
        ]
        return store.read(table, overlapping_partitions).where(
            self.hold(table.time_column)
        )


def _epoch_to_utc_date(epoch_seconds: int) -> date:
    """Convert epoch seconds to a UTC date, clamped between ``date.min`` and ``date.max``."""
    ordinal = date(1970, 1, 1).toordinal() + epoch_seconds // DAY
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal()))
