"""Entry points that train and apply the models on the dataset in ``data_dir``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import GRN, ISSUE, PUR
from procure_spark.models.anomalies import score_receipts
from procure_spark.models.categories import predict_categories
from procure_spark.models.demand import forecast_demand
from procure_spark.models.lead_time import predict_lead_times
from procure_spark.models.segments import segment_suppliers
from procure_spark.sources.dataset import Dataset

TRAINING_CUTOFF = datetime(2025, 7, 1)
FIRST_FORECAST_MONTH = date(2025, 10, 1)


def lead_time_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the days to first receipt for each line ordered on or after ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    return predict_lead_times(dataset.lines(PUR), dataset.lines(GRN), cutoff)


def item_category_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category from the item name for new or unlabelled order lines."""
    return predict_categories(Dataset(spark, data_dir).lines(PUR), cutoff)


def issue_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_FORECAST_MONTH,
    months: int = 3,
) -> DataFrame:
    """Forecast each item's monthly issued quantity, for replenishment planning."""
    return forecast_demand(Dataset(spark, data_dir).lines(ISSUE), first_month, months)


def supplier_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment suppliers by order volume, item range and order value, for sourcing strategy."""
    return segment_suppliers(Dataset(spark, data_dir).lines(PUR), segments)


def receipt_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank receipts for audit by their combined price, quantity, timing and correction scores."""
    dataset = Dataset(spark, data_dir)
    return score_receipts(dataset.lines(PUR), dataset.lines(GRN), dataset.exports(GRN))
