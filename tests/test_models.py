"""Check that the models beat simple baselines on held-out data and handle edge cases."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from procure_spark.domains import GRN, ISSUE, PUR
from procure_spark.functions.parsing import to_number
from procure_spark.models import jobs
from procure_spark.models.anomalies import score_receipts
from procure_spark.models.categories import predict_categories
from procure_spark.models.demand import forecast_demand
from procure_spark.models.lead_time import predict_lead_times
from procure_spark.models.segments import segment_suppliers
from procure_spark.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    get_dataset_path,
    lines,
    number,
    records,
    collect_sorted_rows,
    trim_spaces,
)

CUTOFF = jobs.TRAINING_CUTOFF


@pytest.fixture
def large():
    return get_dataset_path("sf0.1")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request):
    return get_dataset_path(request.param)


def test_lead_time_predictions_beat_median_baseline(spark, large):
    first_receipt_dates = {}
    for row in records(large, "grn_lines"):
        key = trim_spaces(row["purchase_order_number"]), trim_spaces(row["item_code"])
        if all(key) and row["grn_date"]:
            first_receipt_dates[key] = min(
                first_receipt_dates.get(key, row["grn_date"]), row["grn_date"]
            )
    orders = [row for row in records(large, "pur_lines") if row["order_date"]]
    train_lead_times, holdout_lead_times = [], {}
    for row in orders:
        if received_at := first_receipt_dates.get(
            (trim_spaces(row["order_number"]), trim_spaces(row["item_code"]))
        ):
            lead_days = (received_at.date() - row["order_date"].date()).days
            if row["order_date"] >= CUTOFF:
                holdout_lead_times[row["id"]] = lead_days
            elif received_at < CUTOFF:
                train_lead_times.append(lead_days)

    predictions = dict(jobs.lead_time_prediction(spark, large).collect())
    assert predictions.keys() == {
        row["id"] for row in orders if row["order_date"] >= CUTOFF
    }
    median = np.median(train_lead_times)
    model_error = sum(
        abs(predictions[line_id] - lead_days)
        for line_id, lead_days in holdout_lead_times.items()
    )
    baseline_error = sum(
        abs(median - lead_days) for lead_days in holdout_lead_times.values()
    )
    assert model_error <= 0.75 * baseline_error


def test_category_predictions_meet_holdout_accuracy_threshold(spark, sample):
    predictions = jobs.item_category_prediction(spark, sample).collect()
    is_correct = [label == predicted for _, label, predicted in predictions if label]
    assert np.mean(is_correct) >= 0.85


def test_demand_forecasts_beat_zero_and_last_month_baselines(spark, sample):
    demand = Counter()
    for row in records(sample, "issue_lines"):
        quantity = number(row["quantity"]) or 0
        if quantity > 0 and row["issue_date"] and trim_spaces(row["item_code"]):
            demand[
                trim_spaces(row["item_code"]), f"{row['issue_date']:%Y-%m}"
            ] += quantity
    items = {item for item, month in demand if month < "2025-10"}
    months = ("2025-10", "2025-11", "2025-12")

    rows = jobs.issue_demand_forecast(spark, sample).collect()
    assert_same_rows(
        [r[:3] for r in rows], [(i, m, demand[i, m]) for i in items for m in months]
    )

    def squared_log_error(forecast_fn):
        return sum(
            (math.log1p(forecast_fn(row)) - math.log1p(row.actual_qty)) ** 2
            for row in rows
        )

    baseline = min(
        squared_log_error(lambda _: 0),
        squared_log_error(lambda row: demand[row.item_code, "2025-09"]),
    )
    assert squared_log_error(lambda row: row.forecast_qty) <= 0.9 * baseline


def test_segments_explain_most_of_the_variance(spark, sample):
    rows = jobs.supplier_segments(spark, sample).collect()
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {1, 2, 3, 4, 5}
    clusters = [features[segments == segment] for segment in set(segments)]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.2 * (features**2).sum()


def test_injected_price_anomalies_rank_near_the_top(spark):
    # Inject synthetic anomalies by multiplying the rate of some receipts by 1000.
    dataset = Dataset(spark, get_dataset_path("sf0.01"))
    is_injected = (col("id") % 101 == 0) & (to_number("rate") > 0)
    inflated_rate = when(
        is_injected, (to_number("rate") * 1000).cast("string")
    ).otherwise(col("rate"))
    receipts = dataset.lines(GRN).withColumn("rate", inflated_rate)
    scored_rows = score_receipts(
        dataset.lines(PUR), receipts, dataset.exports(GRN)
    ).collect()

    injected_ids = {row.id for row in dataset.lines(GRN).filter(is_injected).collect()}
    injected_rows = [row for row in scored_rows if row.grn_id in injected_ids]
    assert np.median([row.audit_rank for row in injected_rows]) <= 0.05 * len(
        scored_rows
    )
    assert np.mean([row.main_factor == "price" for row in injected_rows]) >= 0.8


def test_every_edge_case_receipt_gets_a_unique_rank(
    spark, odd_folder, small_keys_are_hot
):
    ranked_rows = collect_sorted_rows(
        jobs.receipt_anomaly_scores(spark, odd_folder), "audit_rank anomaly_score"
    )
    ranks, scores = map(list, zip(*ranked_rows))
    assert ranks == list(range(1, len(records(odd_folder, "grn_lines")) + 1))
    assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_predictions_do_not_leak_future_data(spark, odd_folder, small_keys_are_hot):
    orders, receipts, issues = (
        Dataset(spark, odd_folder).all_lines(PUR, GRN, ISSUE).values()
    )

    def collect_lead_times(df):
        return predict_lead_times(orders, df, CUTOFF).collect()

    def collect_forecasts(df):
        return (
            forecast_demand(df, jobs.FIRST_FORECAST_MONTH, 3)
            .drop("actual_qty")
            .collect()
        )

    def collect_categories(df):
        return predict_categories(df, CUTOFF).drop("given_category").collect()

    assert_same_rows(
        collect_lead_times(receipts),
        collect_lead_times(receipts.filter("grn_date < '2025-07-01'")),
    )
    assert_same_rows(
        collect_forecasts(issues),
        collect_forecasts(issues.filter("issue_date < '2025-10-01'")),
    )
    train_label = expr("if(order_date < '2025-07-01', item_category_code, NULL)")
    masked_orders = orders.withColumn("item_category_code", train_label)
    assert_same_rows(collect_categories(orders), collect_categories(masked_orders))


def test_models_handle_insufficient_training_data(spark):
    orders = lines(
        spark,
        PUR,
        "id order_date item_name supplier_code order_value exchange_rate",
        (1, at("2025-08-01"), "Bolt", "S1", "5", "1"),
        (2, None, " ", "S2", "5", "1"),
    )
    assert collect_sorted_rows(
        predict_lead_times(orders, lines(spark, GRN, "id"), CUTOFF)
    ) == [(1, 0.0)]
    assert collect_sorted_rows(predict_categories(orders, CUTOFF)) == [(1, None, None)]
    assert collect_sorted_rows(segment_suppliers(orders, 5), "segment") == [(1,), (1,)]
