"""Tests for the models, including evaluation on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.by_hand import MICROS_PER_SECOND, View
from tests.compare import assert_same_rows, collect_rows, run_sql, read_table_rows
from tests.made_up import START_EPOCH_S, make_views_at, write_tables
from viewtally.plans.models.anomalies import metric_anomaly_scores
from viewtally.plans.models.bots import bot_user_scores, human_minute_counts
from viewtally.plans.models.clusters import postcode_profile_clusters
from viewtally.plans.models.forecast import traffic_forecast

APRIL_1 = 1_743_465_600
APRIL_7 = APRIL_1 + 6 * 86_400


def test_forecast_reports_actuals_and_baseline(spark, data_dir):
    forecast = collect_rows(traffic_forecast(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in forecast],
        collect_rows(run_sql(data_dir, "forecast_day_views")),
    )
    assert all(0 <= row[4] < np.inf for row in forecast)


def test_forecast_beats_previous_day_baseline_without_data_leakage(
    spark, tmp_path, sample_dir
):
    forecast = collect_rows(traffic_forecast(spark, sample_dir))
    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()
    assert np.square(predicted - actual).sum() < np.square(baseline - actual).sum()

    views = map(View._make, read_table_rows(sample_dir, "page_views"))
    history = [
        view
        for view in views
        if view.arrived_at < APRIL_1 * MICROS_PER_SECOND and view.event_ts < APRIL_1
    ]
    history_only_forecast = collect_rows(
        traffic_forecast(spark, write_tables(tmp_path, page_views=history))
    )
    assert_same_rows(
        [(*row[:2], row[4]) for row in history_only_forecast],
        [(*row[:2], row[4]) for row in forecast],
    )


def test_clusters_converge_and_reduce_variance(spark, sample_dir):
    hours_by_postcode = defaultdict(list)
    for view in map(View._make, read_table_rows(sample_dir, "page_views")):
        if view.is_valid:
            hours_by_postcode[view.postcode].append(view.event_ts // 3_600 % 24)
    hours_by_postcode = {
        postcode: hours
        for postcode, hours in hours_by_postcode.items()
        if len(hours) >= 50
    }
    postcodes, counts, clusters, reported_distances = zip(
        *collect_rows(postcode_profile_clusters(spark, sample_dir)), strict=True
    )
    assert sorted(zip(postcodes, counts, strict=True)) == sorted(
        (postcode, len(hours_by_postcode[postcode])) for postcode in hours_by_postcode
    )
    assert set(clusters) == {0, 1, 2}

    profiles = np.array(
        [
            np.bincount(hours_by_postcode[postcode], minlength=24)
            / len(hours_by_postcode[postcode])
            for postcode in postcodes
        ]
    )
    centroids = np.array(
        [
            profiles[np.equal(clusters, cluster_id)].mean(axis=0)
            for cluster_id in range(3)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert reported_distances == pytest.approx(
        distances[range(len(clusters)), clusters]
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        np.square(reported_distances).sum()
        <= 0.9 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_fewer_profiles_than_clusters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        page_views=make_views_at(*range(50))
        + make_views_at(*range(49), postcode="QB2"),
    )
    assert collect_rows(postcode_profile_clusters(spark, data_dir)) == [
        ("QA1", 50, 0, 0.0)
    ]


def test_bot_labels_and_splits(spark, data_dir):
    users = collect_rows(bot_user_scores(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in users], collect_rows(run_sql(data_dir, "user_verdicts"))
    )
    assert all(0 <= row[4] <= 1 for row in users)


def test_bot_scores_meet_holdout_auc_without_id_or_label_leakage(
    spark, tmp_path, sample_dir
):
    users = collect_rows(bot_user_scores(spark, sample_dir))
    bot_scores, human_scores = (
        [row[4] for row in users if row[2:4] == (is_bot, "test")]
        for is_bot in (True, False)
    )
    assert min(len(bot_scores), len(human_scores)) >= 30
    assert (np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1) / 2 >= 0.8

    remapped_views = [
        View(*row)._replace(user_id=-row[3])
        for row in read_table_rows(sample_dir, "page_views")
    ]
    reviews = [
        (
            -user_id,
            reviewed_at,
            (
                label
                if label is None or reviewed_at < APRIL_7 * MICROS_PER_SECOND
                else not label
            ),
        )
        for user_id, reviewed_at, label in read_table_rows(sample_dir, "user_reviews")
    ]
    rescored_users = collect_rows(
        bot_user_scores(
            spark,
            write_tables(tmp_path, page_views=remapped_views, user_reviews=reviews),
        )
    )
    assert {-row[0]: row[4] for row in rescored_users} == pytest.approx(
        {row[0]: row[4] for row in users}, abs=1e-6
    )


def test_minute_counts_separate_human_and_bot_views(spark, data_dir):
    users = collect_rows(bot_user_scores(spark, data_dir))
    bot_ids = {
        user_id
        for user_id, _, is_bot, _, score in users
        if (score > 0.5 if is_bot is None else is_bot)
    }
    counts_by_window = defaultdict(Counter)
    for view in map(View._make, read_table_rows(data_dir, "page_views")):
        if view.is_valid:
            counts_by_window[
                view.postcode, view.event_ts // 60 * 60 * MICROS_PER_SECOND
            ][view.user_id in bot_ids] += 1
    expected = [
        (*window, counts[False], counts[True])
        for window, counts in counts_by_window.items()
    ]
    assert_same_rows(collect_rows(human_minute_counts(spark, data_dir)), expected)


def test_anomalies_are_detected_below_static_thresholds(spark, tmp_path):
    lag = "records_lag_max"
    input_rate = "records_in_per_second"
    checkpoint = "checkpoint_duration_ms"
    baseline = {lag: 1.0, input_rate: 100.0, checkpoint: 200.0}
    incidents = {(10, lag): 8.0, (20, input_rate): 30.0, (30, checkpoint): 5_000.0}
    benign_outliers = {(40, checkpoint): 5.0, (45, lag): float("nan")}

    def get_metric_value(metric, second):
        return (incidents | benign_outliers).get(
            (second // 60, metric), baseline[metric] * (1 + second % 7 / 100)
        )

    samples = [
        (
            "a",
            "one",
            metric,
            (START_EPOCH_S + second) * MICROS_PER_SECOND,
            get_metric_value(metric, second),
        )
        for metric in baseline
        for second in range(0, 3_600, 5)
    ]
    scores = metric_anomaly_scores(
        spark, write_tables(tmp_path, metric_samples=samples)
    )
    assert scores.count() == 60
    flagged = collect_rows(scores.filter("is_anomaly").select("minute_start", "metric"))
    assert {
        ((start // MICROS_PER_SECOND - START_EPOCH_S) // 60, metric)
        for start, metric in flagged
    } == set(incidents)
