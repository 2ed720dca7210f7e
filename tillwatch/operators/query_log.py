"""Analysis of the query service's log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import in_trailing_window
from tillwatch.functions.formatting import readable_size
from tillwatch.functions.measures import row_count
from tillwatch.operators.ordering import with_median

# Entry type of a finished query, regex for benchmark tags, and name of the query log table.
QUERY_FINISH_TYPE = "QueryFinish"
TAG_PATTERN = "bench:([0-9a-f]{32})"
QUERY_LOG_TABLE_NAME = "query_log"


def slowest_queries(
    log: DataFrame,
    as_of: datetime,
    hours: float = 1,
    k: int = 10,
    preview_length: int = 80,
) -> DataFrame:
    """Return the ``k`` slowest queries finished in the last ``hours``, with truncated text."""
    is_recent = in_trailing_window("event_time", as_of, timedelta(hours=hours))
    query_preview = F.substring("query_text", 1, preview_length).alias("query_head")
    return (
        log.where((F.col("entry_type") == QUERY_FINISH_TYPE) & is_recent)
        .orderBy(
            *map(F.desc, ("query_duration_ms", "event_time", "read_rows")), "query_text"
        )
        .limit(k)
        .select("event_time", "query_duration_ms", "read_rows", query_preview)
    )


def query_log_summary(log: DataFrame, tag: str | None = None) -> DataFrame:
    """Summarise benchmark runs per tag: exact median duration and maximum rows and bytes read.

    Pass ``tag`` to select a single tag. Queries against the log itself are excluded, because their
    text also contains tags.
    """
    query_text = F.col("query_text")
    finished = log.where(
        (F.col("entry_type") == QUERY_FINISH_TYPE)
        & ~query_text.contains(QUERY_LOG_TABLE_NAME)
    )
    tagged = finished.withColumn("tag", F.regexp_extract(query_text, TAG_PATTERN, 1))
    runs = tagged.where(F.col("tag") != "" if tag is None else F.col("tag") == tag)
    duration_counts = runs.groupBy("tag", "query_duration_ms").agg(
        row_count().alias("runs"),
        F.max("read_rows").alias("read_rows"),
        F.max("read_bytes").alias("read_bytes"),
    )
    return (
        with_median(duration_counts, "tag", "query_duration_ms", "runs", "median_ms")
        .groupBy("tag")
        .agg(
            F.sum("runs").alias("runs"),
            F.max("median_ms").alias("median_ms"),
            F.max("read_rows").alias("max_read_rows"),
            F.max("read_bytes").alias("max_read_bytes"),
        )
        .withColumn("max_read_size", readable_size(F.col("max_read_bytes")))
    )
