"""Tests for segment rules, RFM metrics, approximate segmentation and clustering."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from tests.support import (
    simulate_cluster,
    collect_multiset,
    create_df,
    merchant,
    collect_rows,
    daily_stats_row,
)
from tillwatch.operators import segments
from tillwatch.operators.clusters import RFM_COLUMNS, rfm_clusters
from tillwatch.queries import merchants as queries
from tillwatch.schemas import LONG, DAILY_STATS, MERCHANTS, columns
from tillwatch.sources.dataset import Dataset

# Expected segments by recency score, for fm_score <= 2.5, == 3, == 3.5 and >= 4 respectively.
SEGMENT_GRID = {
    1: ("Dormant", "Needs Attention", "At Risk", "At Risk"),
    2: ("Dormant", "Needs Attention", "At Risk", "At Risk"),
    3: ("Needs Attention", "Needs Attention", "Loyal", "Loyal"),
    4: ("New", "Needs Attention", "Loyal", "Champions"),
    5: ("New", "Needs Attention", "Loyal", "Champions"),
}

SCORE_SORT_KEYS = {
    "r_score": lambda row: (
        -row.recency_days,
        row.frequency,
        row.monetary,
        row.merchant_id,
    ),
    "f_score": lambda row: (row.frequency, row.monetary, row.merchant_id),
    "m_score": lambda row: (row.monetary, row.frequency, row.merchant_id),
}


def test_every_score_combination_maps_to_expected_segment(spark):
    scores_df = create_df(
        spark,
        columns(**dict.fromkeys(SCORE_SORT_KEYS, LONG)),
        product(range(1, 6), repeat=3),
    )
    for r, f, m, fm, segment in segments.with_segment(scores_df).collect():
        assert fm == (f + m) / 2
        assert segment == SEGMENT_GRID[r][min(max(f + m - 5, 0), 3)]


def test_rfm_metrics_count_only_successful_payments(spark):
    signup_dates = {
        "busy": date(2027, 1, 1),
        "failing": date(2027, 1, 2),
        "future": date(2027, 2, 1),
    }
    merchants_df = create_df(
        spark,
        MERCHANTS,
        [
            merchant(merchant_id, signup=day)
            for merchant_id, day in signup_dates.items()
        ],
    )
    daily_rows = [
        *[daily_stats_row("busy", date(2027, 1, 5), 3, 1, "7.50")] * 2,
        daily_stats_row("busy", date(2027, 1, 8), 2, 2, "0"),
        daily_stats_row("failing", date(2027, 1, 8), 4, 4, "0"),
        daily_stats_row("unknown", date(2027, 1, 10)),
    ]
    expected = [("busy", 6, 4, 15), ("failing", 9, 0, 0), ("future", -21, 0, 0)]
    for compute_rfm in (segments.rfm_base, segments.merchant_segments):
        rfm_df = compute_rfm(merchants_df, create_df(spark, DAILY_STATS, daily_rows))
        assert sorted(collect_rows(rfm_df, "merchant_id", *RFM_COLUMNS)) == expected


def test_segments_are_independent_of_row_order_and_partitioning(spark, edge_dir):
    dataset = Dataset(spark, edge_dir)
    expected = collect_multiset(
        segments.merchant_segments(dataset.merchants, dataset.daily)
    )
    with simulate_cluster(spark):
        actual_df = segments.merchant_segments(
            dataset.merchants.repartition(5), dataset.daily.repartition(7)
        )
        assert collect_multiset(actual_df) == expected


def test_approximate_segments_match_exact_segments(spark, data_dir):
    exact_df = queries.merchant_segments(spark, data_dir)
    approx_df = queries.approx_merchant_segments(spark, data_dir)
    assert approx_df.dtypes == exact_df.dtypes
    assert collect_multiset(approx_df) == collect_multiset(exact_df)


@pytest.mark.parametrize(
    "segment", [segments.merchant_segments, segments.approx_merchant_segments]
)
def test_scores_are_exact_for_large_input_with_ties(spark, segment):
    num_merchants = 130_000
    ids_df = spark.range(num_merchants).selectExpr(
        "id", "concat('M', id) AS merchant_id"
    )
    merchants_df = ids_df.selectExpr(
        "merchant_id", "'' AS industry", "DATE '2024-01-01' AS signup_date"
    )
    daily_df = ids_df.where("id % 2 = 0").selectExpr(
        "date_add(DATE '2027-01-01', int(id % 7)) AS txn_day",
        "merchant_id",
        "1 + id % 11 AS txn_count",
        "0L AS failed_count",
        "CAST(id % 1009 AS decimal(38,2)) AS success_amount",
    )
    rows = list(segment(merchants_df, daily_df).toArrow().to_pandas().itertuples())
    expected = [rank * 5 // num_merchants + 1 for rank in range(num_merchants)]
    for score, sort_key in SCORE_SORT_KEYS.items():
        assert [getattr(row, score) for row in sorted(rows, key=sort_key)] == expected


def assert_valid_clusters(clustered_df):
    pdf = clustered_df.toPandas()
    log_rfm = np.log1p(pdf[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0).where(
        log_rfm.nunique() > 1, np.inf
    )

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.cluster_id).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster_id - 1]
    assert list(centroids.index) == list(
        range(1, min(6, len(log_rfm.drop_duplicates())) + 1)
    )
    assert (
        pdf.monetary.astype(float)
        .groupby(pdf.cluster_id)
        .mean()
        .is_monotonic_increasing
    )
    assert (
        pdf.cluster_id.groupby([log_rfm[name] for name in RFM_COLUMNS]).nunique().max()
        == 1
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert compute_inertia(pdf.cluster_id) <= compute_inertia(pdf.segment) + 1e-9


def test_clusters_converge_with_inertia_no_higher_than_segments(spark, data_dir):
    clustered_df = queries.rfm_clusters(spark, data_dir)
    assert_valid_clusters(clustered_df)
    input_columns = clustered_df.columns[:-1]
    assert collect_multiset(clustered_df, *input_columns) == collect_multiset(
        queries.merchant_segments(spark, data_dir), *input_columns
    )


@pytest.mark.parametrize("different", [1, 3, 6])
def test_few_distinct_rfm_vectors_each_get_own_cluster(spark, different):
    merchants_df = create_df(spark, MERCHANTS, [merchant(f"M{n}") for n in range(40)])
    daily_rows = [
        daily_stats_row(f"M{n}", date(2027, 1, 1), txns=n if n < different else 0)
        for n in range(40)
    ]
    segments_df = segments.merchant_segments(
        merchants_df, create_df(spark, DAILY_STATS, daily_rows)
    )
    assert_valid_clusters(rfm_clusters(segments_df))


def test_empty_input_produces_no_clusters(spark):
    empty_df = segments.merchant_segments(
        create_df(spark, MERCHANTS, []), create_df(spark, DAILY_STATS, [])
    )
    assert rfm_clusters(empty_df).collect() == []
