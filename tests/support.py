"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch import schemas
from tillwatch.queries.common import AS_OF
from tillwatch.sources.dataset import INPUT_SCHEMAS, stream_files
from tillwatch.sources.files import LOCALLY_CREATED_PATHS
from tillwatch.sources.store import Store

NOW = AS_OF
TODAY = NOW.date()

# Sketch-based distinct counts, compared with a tolerance of 8% or 2, whichever is larger.
APPROXIMATE_COLUMNS = {"active_merchants", "active_day", "active_week", "active_book"}

_id_counter = count()


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def ago(**duration):
    return NOW - timedelta(**duration)


def merchant(
    merchant_id, decline_rate=0.0625, signup=date(2024, 1, 1), industry="Books"
):
    return (merchant_id, industry, signup, Decimal("20.00"), 7.0, decline_rate)


def event(merchant_id="A", time=NOW, amount="10.00", failed=False, reason="declined"):
    outcome = ("Failed", reason) if failed else ("Success", "")
    return (
        f"T{next(_id_counter)}",
        merchant_id,
        time,
        Decimal(amount),
        "card",
        *outcome,
    )


def make_events(merchant_id, time, txns, failed):
    return [event(merchant_id, time, failed=index < failed) for index in range(txns)]


def feed_row(**values):
    defaults = (
        f"F{next(_id_counter)}",
        "A",
        NOW,
        10.0,
        "card",
        "Success",
        None,
        "gateway",
        1,
        NOW,
    )
    return tuple((dict(zip(schemas.EVENT_FEED.names, defaults)) | values).values())


def history_row(day, merchant_id="A", amount=10.0, status="Success", reason=None):
    return (f"H{next(_id_counter)}", merchant_id, day, amount, "card", status, reason)


def export_row(merchant_id, **values):
    defaults = (merchant_id, "Books", "2024-01-01", 20.0, 7.0, 0.0625, None, None)
    return tuple((dict(zip(schemas.MERCHANT_EXPORT.names, defaults)) | values).values())


def daily_stats_row(merchant_id, day, txns=1, failed=0, amount="10.00"):
    return (day, merchant_id, txns, failed, Decimal(amount))


def arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _convert_timestamps(rows, convert):
    return [
        tuple(convert(v) if isinstance(v, datetime) else v for v in row) for row in rows
    ]


def collect_rows(df, *columns):
    """Collect rows as tuples, with timestamps converted to UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    return _convert_timestamps(rows, lambda local_ts: local_ts.astimezone(timezone.utc))


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


def data_files(directory):
    return sorted(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def table_files(store, table):
    return data_files(f"{store.folder.path}/{table.name}")


def reopen_as_new_process(store):
    """Reopen a store as a new process would, with none of its files tracked as locally created."""
    for path in [
        path for path in LOCALLY_CREATED_PATHS if path.startswith(store.folder.path)
    ]:
        del LOCALLY_CREATED_PATHS[path]
    return Store(store.spark, store.folder.path)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def simulate_cluster(spark):
    """Disable AQE coalescing and automatic broadcast joins so small data spans many partitions."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


class MicroBatchSource:
    """A checkpointed streaming file source that reads each written file as one micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark, self.schema = spark, schema
        self.folder = base_dir / "inbox"
        self.checkpoint = str(base_dir / "checkpoint")
        self.folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_id = next(_id_counter)
            path = self.folder / f"{file_id}.parquet"
            pq.write_table(arrow_table(self.schema, rows), path)
            os.utime(path, (10**9 + file_id, 10**9 + file_id))

    def stream(self):
        return stream_files(self.spark, self.folder, self.schema, files_per_batch=1)

    def run(self, start, store, **options):
        query = start(
            self.stream(),
            store=store,
            checkpoint=self.checkpoint,
            every=None,
            **options,
        )
        query.awaitTermination()
        return query


def query_duckdb(data_dir, sql):
    """Run SQL in DuckDB over the input tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(sql)
        rows = _convert_timestamps(
            relation.fetchall(), lambda naive_ts: naive_ts.replace(tzinfo=timezone.utc)
        )
        return relation.columns, rows


def _values_match(column, found, expected):
    if found is None or expected is None:
        return found is expected
    if column in APPROXIMATE_COLUMNS:
        return abs(found - expected) <= max(2, 0.08 * expected)
    if isinstance(found, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected


def assert_matches_sql(df, data_dir, sql, ordered=False, unstated=()):
    """Assert that ``df`` matches the DuckDB result of ``sql``, ignoring columns in ``unstated``."""
    columns, expected = query_duckdb(data_dir, sql)
    assert [name for name in df.columns if name not in unstated] == columns
    actual = collect_rows(df, *columns)

    def sort_key(row):
        values = (
            value
            for name, value in zip(columns, row)
            if name not in APPROXIMATE_COLUMNS
        )
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in values]

    if not ordered:
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(map(_values_match, columns, *pair))
    ]
    assert mismatches[:3] == []
    return actual
