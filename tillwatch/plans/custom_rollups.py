"""User-defined rollups, persisted in the store and updated by every subsequent batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import CheckFailed
from tillwatch.functions.clock import GRAIN_SECONDS, floor_time
from tillwatch.functions.measures import SKETCH_BITS, row_count, total
from tillwatch.sources.store import Store
from tillwatch.sources.tables import EVENTS, Table


@dataclass(frozen=True)
class RollupSpec:
    """An aggregation of events by ``keys`` and a ``grain``-sized time bucket, ``time_column``.

    ``keys``, ``sums`` and ``distinct`` map output column names to SQL expressions for grouping
    keys, sums and approximate distinct counts, respectively. ``txn_count`` is always included.
    """

    name: str
    time_column: str
    grain: str
    keys: Mapping[str, str] = field(default_factory=dict)
    sums: Mapping[str, str] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.grain not in GRAIN_SECONDS:
            raise ValueError(f"the grain of a rollup is one of {list(GRAIN_SECONDS)}")

    def subtotals(self, events: DataFrame) -> DataFrame:
        """Compute the partial aggregates that ``events`` contribute to the rollup."""
        time_bucket = floor_time("event_time", GRAIN_SECONDS[self.grain]).alias(
            self.time_column
        )
        keys = (F.expr(sql).alias(name) for name, sql in self.keys.items())
        sums = (F.expr(f"sum({sql})").alias(name) for name, sql in self.sums.items())
        sketches = (
            F.expr(
                f"hll_sketch_agg(nvl2({sql}, xxhash64({sql}), NULL), {SKETCH_BITS})"
            ).alias(name)
            for name, sql in self.distinct.items()
        )
        return events.groupBy(time_bucket, *keys).agg(
            row_count().alias("txn_count"), *sums, *sketches
        )

    def merged(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key, keeping the same columns."""
        sums = (F.sum(name).alias(name) for name in ("txn_count", *self.sums))
        sketches = (F.hll_union_agg(name).alias(name) for name in self.distinct)
        return partials.groupBy(self.time_column, *self.keys).agg(*sums, *sketches)


def list_saved_rollups(store: Store) -> list[RollupSpec]:
    """List the custom rollups to update on ingest, excluding copies restored under another name."""
    rollup_tables = (table for table in store.tables() if table.rollup)
    return [
        RollupSpec(**table.rollup)
        for table in rollup_tables
        if table.rollup["name"] == table.name
    ]


def add_rollup(store: Store, rollup: RollupSpec) -> bool:
    """Save a rollup and backfill it from the stored events. Return False if it already exists.

    This is a single transaction, so it commits between the batches of a running ingest. Each event
    is counted exactly once, either by the backfill or by the batch that ingests it.
    """
    with store.change("add-rollup") as change:
        if rollup in list_saved_rollups(store):
            return False
        if store.has(rollup.name):
            raise FileExistsError(
                f"the store already has another table {rollup.name!r}"
            )
        events = store.read(EVENTS)
        partials = rollup.subtotals(events)
        sort_columns = (rollup.time_column, *rollup.keys)
        schema = rollup.merged(partials).schema.toNullable()
        table = Table(
            rollup.name,
            schema,
            rollup.time_column,
            sort_by=sort_columns,
            rollup=asdict(rollup),
        )
        _require_same_total(change.replace(table, partials).read(), events, rollup.name)
    return True


def require_complete_rollup(store: Store, name: str) -> None:
    """Raise ``CheckFailed`` unless the rollup and raw counts match over months with raw events."""
    with store.exclusive():
        retained_partials = store.read(
            name, store.partitions(name, store.months(EVENTS))
        )
        _require_same_total(retained_partials, store.read(EVENTS), name)


def rollup_totals(store: Store, name: str) -> DataFrame:
    """Return a rollup with one row per key, replacing HLL sketches with their estimates."""
    rollup = RollupSpec(**store.table(name).rollup)
    estimates = {column: F.hll_sketch_estimate(column) for column in rollup.distinct}
    return rollup.merged(store.read(name)).withColumns(estimates)


def _require_same_total(partials: DataFrame, events: DataFrame, name: str) -> None:
    rollup_count = partials.agg(total("txn_count")).first()[0]
    event_count = events.count()
    if rollup_count != event_count:
        raise CheckFailed(
            f"{name} counts {rollup_count} of the {event_count} stored events"
        )
