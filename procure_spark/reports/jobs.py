"""Report jobs that run on the dataset in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from procure_spark.domains import GRN, ISSUE, PUR
from procure_spark.reports import estimates, exceptions, orders, spend, stock
from procure_spark.sources.dataset import Dataset

REPORT_DATE = date(2026, 1, 1)


def order_fulfilment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered and received quantities for each order and item."""
    dataset = Dataset(spark, data_dir)
    return orders.compute_fulfilment_status(dataset.lines(PUR), dataset.lines(GRN))


def order_balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stated open quantity does not reconcile with their receipts."""
    dataset = Dataset(spark, data_dir)
    return orders.find_balance_mismatches(dataset.lines(PUR), dataset.lines(GRN))


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's lead time in days from order to first receipt."""
    dataset = Dataset(spark, data_dir)
    return orders.supplier_lead_times(dataset.lines(PUR), dataset.lines(GRN))


def open_order_ageing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate unreceived order lines by department and age on ``as_of``."""
    dataset = Dataset(spark, data_dir)
    return orders.open_order_ageing(dataset.lines(PUR), dataset.lines(GRN), as_of)


def supplier_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date received value per supplier in home currency."""
    dataset = Dataset(spark, data_dir)
    return spend.supplier_monthly_spend(dataset.lines(PUR), dataset.lines(GRN))


def cost_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ordered, received and issued value by department and cost code, with subtotals."""
    return spend.summarize_cost_flows(Dataset(spark, data_dir).all_lines())


def top_suppliers_per_category(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top suppliers in each item category by ordered value."""
    return spend.rank_top_suppliers(Dataset(spark, data_dir).lines(PUR), count)


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts priced differently from their order and compute the cost variance."""
    dataset = Dataset(spark, data_dir)
    return exceptions.find_price_variances(dataset.lines(PUR), dataset.lines(GRN))


def order_rate_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3, min_lines: int = 5
) -> DataFrame:
    """Find order lines with an outlier unit price for the item, such as a misplaced decimal."""
    return exceptions.find_rate_outliers(
        Dataset(spark, data_dir).lines(PUR), factor, min_lines
    )


def duplicate_receipt_suspects(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Find likely duplicate deliveries recorded under different receipt numbers."""
    return exceptions.find_duplicate_receipts(
        Dataset(spark, data_dir).lines(GRN), within_days
    )


def stock_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's daily receipts, issues and running balance."""
    dataset = Dataset(spark, data_dir)
    return stock.compute_daily_balances(dataset.lines(GRN), dataset.lines(ISSUE))


def stock_ageing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Break down each item's stock on hand by age bucket."""
    dataset = Dataset(spark, data_dir)
    return stock.compute_stock_ageing(dataset.lines(GRN), dataset.lines(ISSUE), as_of)


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's daily closing stock and moving average cost."""
    dataset = Dataset(spark, data_dir)
    return stock.compute_moving_average_costs(dataset.lines(GRN), dataset.lines(ISSUE))


def issue_last_receipt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each stock issue at the item's latest purchase rate as of the issue date."""
    dataset = Dataset(spark, data_dir)
    return stock.get_last_receipt_rates(dataset.lines(GRN), dataset.lines(ISSUE))


def fifo_issue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each stock issue to receipts in first-in, first-out (FIFO) order."""
    dataset = Dataset(spark, data_dir)
    return stock.allocate_fifo(dataset.lines(GRN), dataset.lines(ISSUE))


def item_abc_classes(
    spark: SparkSession, data_dir: str, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank items by consumption value and assign ABC classes."""
    return stock.classify_abc(Dataset(spark, data_dir).lines(ISSUE), a_share, b_share)


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item, cost code and document counts per feed, by month and overall."""
    return estimates.estimate_monthly_distincts(Dataset(spark, data_dir).all_lines())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line value quantiles per feed and category, for setting review thresholds."""
    return estimates.estimate_value_quantiles(Dataset(spark, data_dir).all_lines())


def frequent_receipt_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent orders, items and suppliers in the receipt feed."""
    key_columns = ["purchase_order_number", "item_code", "supplier_code"]
    return estimates.find_frequent_values(
        Dataset(spark, data_dir).exports(GRN), key_columns, share
    )
