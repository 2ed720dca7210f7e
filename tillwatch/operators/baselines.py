"""Robust and empirical Bayes estimates of merchants' baseline failure rates."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import beta_binomial
from tillwatch.functions.clock import MINUTE, floor_time
from tillwatch.functions.measures import failure_count, row_count
from tillwatch.operators.anomalies import VARIANCE_FLOOR, Detector
from tillwatch.session import checkpoint_dataframe

MAX_BROADCAST_INDUSTRIES = 100_000

# Pickle the fitting code by value so that executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(beta_binomial)


def burst_free_baselines(
    events: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Estimate each merchant's failure rate by iteratively removing bursts until convergence.

    Events are counted in tumbling windows. Each iteration removes the windows that would alert
    against the rate of the remaining ones, which lowers that rate and may expose more outliers.
    Only eligible windows can be removed (at most 96 a day, regardless of volume), so they are
    collected into an array per merchant and no shuffle is needed between iterations.
    """
    window_counts = events.groupBy(
        "merchant_id", floor_time("event_time", detector.window_minutes * MINUTE)
    ).agg(row_count().alias("txns_15m"), failure_count().alias("failed_15m"))
    eligible_window = F.when(
        F.expr(detector.eligible()), F.expr("struct(txns_15m AS n, failed_15m AS f)")
    )
    merchant_counts = window_counts.groupBy("merchant_id").agg(
        F.sum("txns_15m").alias("txns"),
        F.sum("failed_15m").alias("failed"),
        F.collect_list(eligible_window).alias("suspects"),
    )
    initial_state = F.expr("struct(0L AS windows, 0L AS n, 0L AS f, 0L AS passes)")

    def rate_excluding(removed: Column) -> Column:
        return (F.col("failed") - removed["f"]) / (F.col("txns") - removed["n"])

    def is_outlier(window: Column, baseline_rate: Column) -> Column:
        window_rate = window["f"] / window["n"]
        std_error = F.sqrt(
            F.greatest(baseline_rate * (1 - baseline_rate), F.lit(VARIANCE_FLOOR))
            / window["n"]
        )
        return (window_rate >= baseline_rate + detector.min_lift) & (
            (window_rate - baseline_rate) / std_error >= detector.min_z
        )

    def remove_outliers(removed: Column, iteration: Column) -> Column:
        # The rate never increases, so earlier outliers remain outliers and are simply recounted.
        outliers = F.filter(
            "suspects", lambda window: is_outlier(window, rate_excluding(removed))
        )
        next_state = F.aggregate(
            outliers,
            initial_state,
            lambda acc, window: F.struct(
                (acc["windows"] + 1).alias("windows"),
                (acc["n"] + window["n"]).alias("n"),
                (acc["f"] + window["f"]).alias("f"),
                iteration.alias("passes"),
            ),
            lambda acc: F.when(acc["windows"] > removed["windows"], acc).otherwise(
                removed
            ),
        )
        return F.when(removed["passes"] == iteration - 1, next_state).otherwise(removed)

    iterations = F.expr("sequence(1L, greatest(size(suspects), 1L))")
    removed = F.col("removed")
    return merchant_counts.withColumn(
        "removed", F.aggregate(iterations, initial_state, remove_outliers)
    ).select(
        "merchant_id",
        rate_excluding(initial_state).alias("raw_rate"),
        rate_excluding(removed).alias("clean_rate"),
        removed["windows"].alias("removed_windows"),
        removed["n"].alias("removed_txns"),
        removed["passes"].alias("rounds"),
    )


def fit_decline_priors(merchants: DataFrame, daily: DataFrame) -> DataFrame:
    """Estimate each merchant's decline rate from its history, shrunk towards its industry mean.

    Rates within an industry are modelled as a beta distribution with mean ``prior_mean`` and an
    effective sample size of ``prior_strength`` payments. Three exact histograms are sufficient
    statistics for the likelihood, so only those are sent to the fitting task. ``k`` distinct counts
    require about ``k * k / 2`` payments, so histogram size grows at most with the square root of
    an industry's traffic.
    """
    lifetime_counts = daily.groupBy("merchant_id").agg(
        F.sum("txn_count").alias("txns"), F.sum("failed_count").alias("failed")
    )
    profiles_df = merchants.select("merchant_id", "industry", "decline_rate")
    merchant_stats = checkpoint_dataframe(
        profiles_df.join(lifetime_counts, "merchant_id", "left").fillna(
            0, ["txns", "failed"]
        )
    )
    unpivoted_df = merchant_stats.selectExpr(
        "industry",
        "double(txns) AS txns",
        "double(failed) AS failed",
        "double(txns - failed) AS succeeded",
        "double(decline_rate) AS configured",
    ).unpivot("industry", None, "measure", "value")
    histograms_df = unpivoted_df.groupBy(
        "industry", "measure", F.expr("if(measure = 'configured', 0, value) AS bin")
    ).agg(F.avg("value").alias("value"), row_count().alias("merchants"))
    fitted_df = histograms_df.groupBy("industry").applyInPandas(
        beta_binomial.fit_industry,
        "industry string, prior_mean double, prior_strength double",
    )
    priors_df = checkpoint_dataframe(fitted_df)
    if priors_df.count() <= MAX_BROADCAST_INDUSTRIES:
        priors_df = F.broadcast(priors_df)
    return merchant_stats.join(priors_df, "industry").selectExpr(
        "merchant_id",
        "industry",
        "txns",
        "failed",
        "prior_mean",
        "prior_strength",
        "(failed + prior_mean * prior_strength) / (txns + prior_strength) AS fitted_rate",
    )
