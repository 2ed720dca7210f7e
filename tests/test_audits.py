"""Tests for the resent-event audit, which compares full rows only for candidate duplicate IDs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import simulate_cluster, collect_multiset, event, create_df
from tillwatch.operators.audits import resent_event_audit
from tillwatch.schemas import EVENTS

EXPECTED_AUDIT = Counter(
    [
        ("resent", 3, 1, False, 30, 20),
        ("retried", 2, 2, True, 10, 0),
        ("", 2, 2, False, 20, 0),
        (None, 2, 1, False, 20, 10),
        ("blank", 2, 1, None, 0, 0),
    ]
)


@pytest.fixture
def events(spark):
    default_fields = event()[1:]
    rows = [event() for _ in range(2000)]
    rows += [("resent", *default_fields)] * 3 + [
        (None, *default_fields),
        ("blank", *[None] * 6),
    ] * 2
    rows += [("retried", *default_fields), ("retried", *event(failed=True)[1:])]
    rows += [("", *default_fields), ("", *event("B")[1:])]
    with simulate_cluster(spark):
        yield create_df(spark, EVENTS, rows)


def test_hash_collisions_are_not_reported_as_duplicates(events, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column) % 2)
    assert collect_multiset(resent_event_audit(events)) == EXPECTED_AUDIT


@pytest.mark.parametrize("count", [0, 3])
def test_audit_is_empty_without_duplicates(spark, count):
    assert (
        resent_event_audit(
            create_df(spark, EVENTS, [event() for _ in range(count)])
        ).collect()
        == []
    )
