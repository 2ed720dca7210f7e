"""Tests for validating input rows and casting them to the table schemas."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOW,
    collect_multiset,
    export_row,
    feed_row,
    create_df,
    history_row,
    collect_rows,
    settings,
)
from tillwatch.operators import conform
from tillwatch.schemas import EVENT_FEED, EVENTS, HISTORY, MERCHANT_EXPORT, MERCHANTS
from tillwatch.sources.dataset import Dataset


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_row_is_either_accepted_or_rejected(spark, edge_dir, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        dataset = Dataset(spark, edge_dir)
        for raw_df, get_accepted, get_rejected in [
            (dataset.feed, conform.conform_events, conform.validate_events),
            (dataset.history, conform.prepare_history, conform.validate_history),
            (
                dataset.merchant_export.distinct(),
                conform.conform_merchants,
                conform.validate_merchants,
            ),
        ]:
            assert (
                0
                < get_rejected(raw_df).count()
                == raw_df.count() - get_accepted(raw_df).count()
            )


def test_accepted_events_are_cast_to_table_schema(spark):
    subsecond_time = NOW + timedelta(microseconds=999_999)
    feed_df = create_df(
        spark,
        EVENT_FEED,
        [feed_row(transaction_id="", event_time=subsecond_time, amount=-1.005)],
    )
    events_df = conform.conform_events(feed_df)
    assert events_df.schema.toNullable() == EVENTS
    assert collect_rows(events_df) == [
        ("", "A", NOW, Decimal("-1.01"), "card", "Success", "")
    ]


def test_rejected_events_keep_original_values_and_list_all_invalid_columns(spark):
    row = feed_row(merchant_id=None, amount=1e16, status="Failed ")
    rejected_df = conform.validate_events(
        create_df(spark, EVENT_FEED, [row, row, feed_row()])
    )
    assert collect_rows(rejected_df) == [(*row, "merchant_id,amount,status")] * 2


def test_strict_mode_raises_on_invalid_batch_even_for_count(spark):
    assert (
        conform.conform_events(
            create_df(spark, EVENT_FEED, [feed_row()]), strict=True
        ).count()
        == 1
    )
    invalid_df = create_df(spark, EVENT_FEED, [feed_row(), feed_row(status="Pending")])
    with pytest.raises(Exception, match="bad columns: status"):
        conform.conform_events(invalid_df, strict=True).count()


def test_deduplicates_merchants(spark):
    rows = [
        export_row("A", industry=""),
        export_row("A", industry=""),
        export_row("B", industry=None),
    ]
    merchants_df = conform.conform_merchants(create_df(spark, MERCHANT_EXPORT, rows))
    assert merchants_df.schema.toNullable() == MERCHANTS
    assert collect_rows(merchants_df, "merchant_id", "industry") == [("A", "")]


def test_history_treats_any_status_except_failed_as_success(spark):
    rows = [
        history_row("2025-01-31", status=status)
        for status in ("Failed", "failed", None)
    ]
    rows += [history_row("2025-01-31", amount=None), history_row("2025-02-01")]
    prepared_df = conform.prepare_history(
        create_df(spark, HISTORY, rows), [date(2025, 1, 1)]
    )
    assert collect_multiset(prepared_df, "failed", "success_amount") == Counter(
        [(True, 0), (False, 10), (False, 10), (False, 0)]
    )
