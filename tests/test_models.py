"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

from datetime import datetime, time

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyhouse.config import PERIOD_START, TRAINING_CUTOFF
from tallyhouse.models.break_cause import break_cause_model
from tallyhouse.models.forecast import (
    HORIZON,
    collection_forecast,
    forecast_hours,
    count_hourly_notifications,
)
from tallyhouse.models.late_settlement import (
    late_settlement_model,
    predict_late,
    build_settlement_outcomes,
)
from tallyhouse.models.segments import FEATURES, retailer_segments
from tallyhouse.sources.feeds import read_bank, read_gateway
from tests import brute_force
from tests.support import (
    NOON,
    multiset,
    entry,
    notification,
    posting,
    run_job_on_datasets,
    to_row_multiset,
    run_sql,
    write_feeds,
)

CUTOFF = datetime.combine(TRAINING_CUTOFF, time())


def query_verdicts(data_dir, comparison):
    sql = f"""
        SELECT transfer_unique_no, last(cause ORDER BY reviewed_at, review_id) AS cause FROM break_reviews
        WHERE cause IS NOT NULL AND reviewed_at {comparison} '{CUTOFF}' GROUP BY 1"""
    return dict(list(to_row_multiset(run_sql(sql, data_dir))))


def test_predicted_causes_agree_with_holdout_reviews(spark, data_dirs, sample_dir):
    credited_sql = "SELECT DISTINCT transfer_unique_no FROM ec_notify_request WHERE status = 'CREDITED'"
    results = run_job_on_datasets(spark, break_cause_model, data_dirs)
    for data_dir, result in results.items():
        train_labels = query_verdicts(data_dir, "<")
        unreviewed = (
            row
            for row in to_row_multiset(run_sql(credited_sql, data_dir))
            if row[0] not in {None, *train_labels}
        )
        assert to_row_multiset(result, "transfer_unique_no") == multiset(*unreviewed)
        assert all(
            cause in train_labels.values() and 0 <= confidence <= 1
            for _, cause, confidence in to_row_multiset(result)
        )

    test_labels = query_verdicts(sample_dir, ">=")
    is_correct = [
        cause == test_labels[transfer]
        for transfer, cause, _ in to_row_multiset(results[sample_dir])
        if transfer in test_labels
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.8


@pytest.mark.parametrize("first_review, learnt", [(NOON, "BANK_FEE"), (CUTOFF, None)])
def test_break_cause_model_trains_only_on_reviews_before_cutoff(
    spark, tmp_path, first_review, learnt
):
    data_dir = write_feeds(
        tmp_path,
        gateway=[notification("T1"), notification("T2")],
        ledger=[entry()],
        bank=[posting("T1", 99), posting("T2", 99)],
        reviews=[
            (1, "T1", "BANK_FEE", first_review),
            (2, "T1", "NO_FAULT", CUTOFF),
            (3, "T2", "NO_FAULT", CUTOFF),
        ],
    )
    predictions_df = break_cause_model(spark, data_dir).where(
        "transfer_unique_no = 'T2'"
    )
    assert to_row_multiset(predictions_df, "predicted_cause") == multiset((learnt,))


def test_late_settlement_model_meets_auc_threshold(spark, data_dirs, sample_dir):
    outcomes_sql = f"""
        SELECT transfer_unique_no, min(transfer_timestamp)::DATE AS day, min(value_date) > day AS settled_late
        FROM ec_notify_request LEFT JOIN ra_bank_statement ON rrn_num = transfer_unique_no AND drcr_flag = 'C'
        WHERE status = 'CREDITED' AND transfer_unique_no IS NOT NULL GROUP BY 1 HAVING day >= '{TRAINING_CUTOFF}'"""
    results = run_job_on_datasets(spark, late_settlement_model, data_dirs)
    for data_dir, result in results.items():
        assert to_row_multiset(
            result.drop_columns("late_probability")
        ) == to_row_multiset(run_sql(outcomes_sql, data_dir))
        assert all(
            0 <= probability <= 1
            for probability in result["late_probability"].to_pylist()
        )
    scores_and_labels = to_row_multiset(
        results[sample_dir], "late_probability", "settled_late"
    )
    assert brute_force.area_under_roc(list(scores_and_labels.elements())) >= 0.85


def test_scored_transfer_bank_rows_do_not_leak_into_late_probability(spark, sample_dir):
    gateway_df = read_gateway(spark, sample_dir)
    bank_df = read_bank(spark, sample_dir)
    baseline_df = predict_late(build_settlement_outcomes(gateway_df, bank_df)).drop(
        "settled_late"
    )
    unscored_bank_df = bank_df.join(
        baseline_df.selectExpr("transfer_unique_no AS rrn_num"), "rrn_num", "anti"
    )
    assert to_row_multiset(
        predict_late(build_settlement_outcomes(gateway_df, unscored_bank_df)).drop(
            "settled_late"
        )
    ) == to_row_multiset(baseline_df)


def test_forecast_outperforms_per_type_mean_baseline(spark, data_dirs, sample_dir):
    counts_sql = """
        SELECT transfer_type, date_trunc('hour', transfer_timestamp) AS hour_start, count(*) AS actual
        FROM ec_notify_request WHERE status = 'CREDITED' GROUP BY ALL"""
    results = run_job_on_datasets(spark, collection_forecast, data_dirs)
    for data_dir, result in results.items():
        actuals = {
            row[:2]: row[2] for row in to_row_multiset(run_sql(counts_sql, data_dir))
        }
        assert (
            len(to_row_multiset(result, "transfer_type", "hour_start"))
            == result.num_rows
            == 4 * 7 * 24
        )
        assert all(
            row[2] == actuals.get(row[:2], 0) and 0 <= row[3] < np.inf
            for row in to_row_multiset(result)
        )

    means_sql = f"SELECT transfer_type, sum(actual) / (21 * 24) FROM ({counts_sql}) WHERE hour_start < '{CUTOFF}' GROUP BY 1"
    hourly_pdf = results[sample_dir].to_pandas()
    baseline = hourly_pdf.transfer_type.map(
        dict(list(to_row_multiset(run_sql(means_sql, sample_dir))))
    )
    assert ((hourly_pdf.forecast - hourly_pdf.actual) ** 2).sum() <= 0.75 * (
        (baseline - hourly_pdf.actual) ** 2
    ).sum()


def test_holdout_actuals_do_not_leak_into_forecast(spark, sample_dir):
    counts_df = count_hourly_notifications(
        read_gateway(spark, sample_dir), PERIOD_START, TRAINING_CUTOFF + HORIZON
    )
    altered_df = counts_df.withColumn(
        "actual", expr(f"if(date(hour_start) < '{TRAINING_CUTOFF}', actual, 1000)")
    )
    baseline_rows, altered_rows = (
        forecast_hours(df, TRAINING_CUTOFF).drop("actual").collect()
        for df in (counts_df, altered_df)
    )
    assert [row.forecast for row in sorted(baseline_rows)] == pytest.approx(
        [row.forecast for row in sorted(altered_rows)]
    )


def test_retailers_are_assigned_to_nearest_centroid(
    spark, data_dirs, sample_dir, empty_dir
):
    results = run_job_on_datasets(spark, retailer_segments, data_dirs)
    assert results.pop(empty_dir).num_rows == 0
    for data_dir, result in results.items():
        points, segments = (
            result.select(FEATURES).to_pandas().to_numpy(),
            result["segment"].to_numpy(),
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])
        if data_dir == sample_dir:
            assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (
                points**2
            ).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 6], [5] * 30, [5] * 30 + [6, 7, 10**6]])
def test_low_cardinality_input_yields_one_segment_per_distinct_feature_vector(
    spark, tmp_path, amounts
):
    gateway = [
        notification(amount=amount, client=str(i)) for i, amount in enumerate(amounts)
    ]
    segments = to_row_multiset(
        retailer_segments(spark, write_feeds(tmp_path, gateway=gateway)), "segment"
    )
    assert segments.total() == len(amounts) and set(segments) == set(
        zip(range(len(set(amounts))))
    )
