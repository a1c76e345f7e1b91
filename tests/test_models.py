"""Tests for the models against exact solutions, simple baselines and held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from ledgerflow.models.anomalies import score_anomalies
from ledgerflow.models.classifier import backtest, train
from ledgerflow.models.explainable import fit_fraud_coefficients
from ledgerflow.models.forecast import forecast_last_week
from ledgerflow.models.segments import segment_senders
from ledgerflow.operators.quality import filter_valid_rows
from ledgerflow.queries.sql import VALID_ROWS, VALID_TRANSACTIONS
from ledgerflow.sources.dataset import transactions
from tests.comparing import (
    area_under_roc,
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
)
from tests.rows import create_dataframe, assign_txn_ids, txn, values


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_coefficients_match_newtons_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    examples = fetch_sql_rows(
        data_dir,
        f"""SELECT 1, coalesce(type = 'TRANSFER', false), coalesce(type = 'CASH_OUT', false),
            ln(1 + amount), ln(1 + oldbalanceOrg), newbalanceOrig = 0, isFraud
        FROM {VALID_TRANSACTIONS} WHERE isfinite(amount) AND isfinite(oldbalanceOrg)""",
    )
    x = np.array(examples, float)[:, :-1]
    y = np.array(examples, float)[:, -1]
    ridge = np.diag([0] + [0.001] * 5)
    expected = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ expected))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + ridge
        expected -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ expected)

    weights_df = fit_fraud_coefficients(transactions(spark, data_dir))
    fitted = {row.feature: row for row in weights_df.collect()}
    features = [
        "intercept",
        "is_transfer",
        "is_cash_out",
        "log_amount",
        "log_balance",
        "emptied",
    ]
    assert [fitted[name].weight for name in features] == pytest.approx(
        expected, abs=1e-4
    )
    assert [row.training_rows for row in fitted.values()] == [len(y)] * 6


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_input_returns_no_coefficients(spark, label):
    assert fit_fraud_coefficients(
        create_dataframe(spark, assign_txn_ids([txn(isFraud=label)] * 3))
    ).isEmpty()


def test_classifier_beats_per_type_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    txns = transactions(spark, medium_dir)
    scores = dict(
        backtest(txns, str(tmp_path / "a")).select("txn_id", "fraud_score").collect()
    )
    holdout_rows = fetch_sql_rows(
        medium_dir,
        f"""SELECT txn_id, isFraud,
            coalesce(avg(isFraud) FILTER (step <= 480) OVER (PARTITION BY type), 0)
        FROM {VALID_TRANSACTIONS} QUALIFY step > 480""",
    )
    assert scores.keys() == {txn_id for txn_id, _, _ in holdout_rows}
    baseline_auc = area_under_roc((rate, label) for _, label, rate in holdout_rows)
    model_auc = area_under_roc(
        (scores[txn_id], label) for txn_id, label, _ in holdout_rows
    )
    assert model_auc >= baseline_auc + (1 - baseline_auc) / 4

    flipped_label = when(col("step") > 480, 1 - col("isFraud")).otherwise(
        col("isFraud")
    )
    flipped_df = txns.withColumns(
        {"isFraud": flipped_label, "isFlaggedFraud": 1 - col("isFlaggedFraud")}
    )
    rescored_df = backtest(flipped_df, str(tmp_path / "b")).select(
        "txn_id", "fraud_score"
    )
    assert dict(rescored_df.collect()) == pytest.approx(scores)


def test_classifier_scores_edge_case_rows(spark, awkward_dir, tmp_path):
    scored_df = backtest(
        transactions(spark, awkward_dir), str(tmp_path / "model"), training_days=5
    )
    scores = values(scored_df, "fraud_score")
    holdout_rows = fetch_sql_rows(
        awkward_dir, f"SELECT txn_id FROM {VALID_TRANSACTIONS} WHERE step > 120"
    )
    assert len(scores) == len(holdout_rows)
    assert 0 <= scores[0] <= scores[-1] <= 1


@pytest.mark.parametrize("past", [[], [txn(step=1)]], ids=["no history", "no fraud"])
def test_scores_are_zero_without_fraud_in_training_data(spark, tmp_path, past):
    scored_df = backtest(
        create_dataframe(spark, assign_txn_ids([txn(step=500), *past])),
        str(tmp_path / "model"),
    )
    assert_same_rows(scored_df, [(0, 0, 0.0)])


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_senders_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segmented_df = segment_senders(transactions(spark, data_dir))
    assert_matches_sql(
        segmented_df.drop("segment"),
        data_dir,
        f"""SELECT nameOrig, log10(1 + count(*)) AS log_count,
            log10(1 + avg(amount)) AS log_mean_amount,
            count(*) FILTER (type = 'PAYMENT') / count(*) AS payment_share,
            count(*) FILTER (type = 'TRANSFER') / count(*) AS transfer_share
        FROM {VALID_TRANSACTIONS} WHERE isfinite(amount) AND nameOrig IS NOT NULL GROUP BY 1""",
    )
    matrix = np.array([row[1:] for row in segmented_df.collect()])
    points, segments = matrix[:, :4], matrix[:, 4]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize("kinds", [1, 5])
def test_few_distinct_sender_profiles_get_one_segment_each(spark, kinds):
    amounts = [1.0] * 300 + [1.5, 2.0, 1e3, 1e12][: kinds - 1]
    rows = assign_txn_ids(
        txn(nameOrig=f"C{n}", amount=amount) for n, amount in enumerate(amounts)
    )
    assert set(
        values(segment_senders(create_dataframe(spark, rows)), "segment")
    ) == set(range(kinds))


def test_single_sender_produces_one_segment(spark):
    assert values(segment_senders(create_dataframe(spark, [txn()])), "segment") == [0]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts_sql = f"SELECT step, count(*) FROM {VALID_ROWS} WHERE step > 0 GROUP BY 1"
    counts = dict(fetch_sql_rows(data_dir, counts_sql))
    forecast = (
        forecast_last_week(transactions(spark, data_dir)).orderBy("step").collect()
    )
    steps = range(max(counts) - 167, max(counts) + 1)
    assert [row[:2] for row in forecast] == [
        (step, counts.get(step, 0)) for step in steps
    ]
    error = sum(abs(row.forecast_count - row.actual_count) for row in forecast)
    assert error < sum(
        abs(counts.get(row.step - 168, 0) - row.actual_count) for row in forecast
    )


def test_forecast_ignores_historical_spikes_and_holdout_week(spark):
    def base_count(step: int) -> int:
        return 20 if step % 24 >= 8 else 0

    outliers = {60: 500, 400: 300, 527: 1}
    rows = [
        txn(step=step)
        for step in range(1, 528)
        for _ in range(outliers.get(step, base_count(step)))
    ]
    forecast = forecast_last_week(create_dataframe(spark, rows)).collect()
    assert [row.forecast_count for row in forecast] == pytest.approx(
        [base_count(row.step) for row in forecast]
    )
    assert forecast_last_week(create_dataframe(spark, [txn(step=503)])).isEmpty()
    assert set(
        values(
            forecast_last_week(create_dataframe(spark, [txn(step=504)])),
            "forecast_count",
        )
    ) == {0}


def test_forecast_follows_trend_despite_duplicated_day(spark):
    def base_count(step: int) -> int:
        return 10 + step // 24

    rows = [txn(step=step) for step in range(1, 720) for _ in range(base_count(step))]
    replayed_rows = [row for row in rows if row["step"] < 24]
    forecast = forecast_last_week(
        create_dataframe(spark, rows + replayed_rows)
    ).collect()
    assert [row.forecast_count for row in forecast] == pytest.approx(
        [base_count(row.step) for row in forecast]
    )


def create_hourly_df(spark, counts: dict[int, int]):
    counts_df = spark.createDataFrame(list(counts.items()), "step int, rows int")
    defaults = {name: lit(value) for name, value in txn().items() if name != "step"}
    return counts_df.select("step", explode(array_repeat("step", "rows"))).withColumns(
        defaults
    )


@pytest.mark.parametrize("weeks", [3, 5])
def test_forecast_learns_weekend_seasonality(spark, weeks):
    rng = np.random.default_rng(weeks)
    counts = {
        step: int(rng.poisson(80 if (step % 24 < 12) == (step // 24 % 7 < 5) else 20))
        for step in range(1, 168 * weeks + 1)
    }
    forecast = forecast_last_week(create_hourly_df(spark, counts)).collect()
    error = sum(abs(row.forecast_count - row.actual_count) for row in forecast)
    assert error < sum(
        abs(counts[row.step - 168] - row.actual_count) for row in forecast
    )


def test_forecast_uses_full_history_and_skips_gaps(spark):
    steps = [step for step in range(1, 168 * 40 + 1) if not 168 * 20 < step <= 168 * 30]
    counts = {step: 5 if step <= 168 * 20 else 4 for step in steps}
    assert set(
        values(forecast_last_week(create_hourly_df(spark, counts)), "forecast_count")
    ) == {5}
    assert (
        forecast_last_week(create_hourly_df(spark, {1: 1, 2**31 - 1: 1})).count() == 168
    )


def test_logs_convergence_warning_at_max_iterations(spark, small_dir, tmp_path, caplog):
    txns = transactions(spark, small_dir)
    train(filter_valid_rows(txns), str(tmp_path / "model"), max_iterations=1)
    fit_fraud_coefficients(txns, max_iterations=1)
    segment_senders(txns, max_iterations=1)
    assert caplog.text.count("may not have converged") == 3


def test_each_type_has_its_own_anomaly_model_at_high_cardinality(spark):
    rows = [txn(type=f"T{n}", amount=2.0 ** (n % 9)) for n in range(3_000)]
    assert set(
        values(
            score_anomalies(create_dataframe(spark, assign_txn_ids(rows))),
            "anomaly_score",
        )
    ) == {0}


def test_injected_anomalies_get_highest_scores_and_correct_reason(spark):
    anomalies = [txn(step=15), txn(newbalanceDest=99.0), txn(type="REVERSAL")]
    scored_df = score_anomalies(
        create_dataframe(spark, assign_txn_ids(anomalies + [txn()] * 200))
    ).filter("anomaly_score > 0")
    assert_same_rows(
        scored_df.select("txn_id", "main_reason"),
        [(0, "hour"), (1, "balance_mismatch"), (2, "type")],
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_every_valid_transaction_gets_a_finite_anomaly_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_rows = (
        score_anomalies(transactions(spark, data_dir)).orderBy("txn_id").collect()
    )
    labels = dict(
        fetch_sql_rows(data_dir, f"SELECT txn_id, isFraud FROM {VALID_TRANSACTIONS}")
    )
    assert [row.txn_id for row in scored_rows] == sorted(labels)
    assert all(0 <= row.anomaly_score < 100 for row in scored_rows)
    if folder == "medium_dir":
        assert (
            area_under_roc(
                (row.anomaly_score, labels[row.txn_id]) for row in scored_rows
            )
            > 0.8
        )
