"""Dashboard star schema: one fact table, with the master lists as surrogate-keyed dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from procure_spark.domains import Domain
from procure_spark.functions.money import AMOUNT_TYPE, PRODUCT_TYPE, line_value
from procure_spark.functions.parsing import to_number
from procure_spark.gold.masters import MASTERS, Master, master_entries
from procure_spark.operators.conform import Feeds, conformed_columns, union_feeds
from procure_spark.operators.ordered import number_rows
from procure_spark.operators.skew import lookup_stored
from procure_spark.session import run_concurrently, create_local_dataframe
from procure_spark.sources.lake import Lake

FACT_TABLE = "fact_lines"
UNKNOWN_MEMBER_KEY = 0


def store_star_schema(lake: Lake, feeds: Feeds) -> DataFrame:
    """Overwrite the four ``dim_<kind>`` tables, then the fact table; return the stored facts.

    The grain is one row per order, receipt or issue line. Surrogate keys start at 1 in natural key
    order, and each dimension has an unknown member with key 0 for lines with a null code.
    """

    def write_dimension(master: Master) -> DataFrame:
        return lake.table(f"dim_{master.kind}").replace(_build_dimension(master, feeds))

    lines = facts = union_feeds(feeds, _fact_columns)
    for master, dimension in zip(
        MASTERS, run_concurrently(lake.spark, write_dimension, MASTERS)
    ):
        key_lookup = dimension.select(_key(master), *master.codes)
        facts = lookup_stored(facts, key_lookup, master.codes, measure_on=lines)
    surrogate_keys = [_key(master) for master in MASTERS]
    facts = facts.select(
        "domain", "id", *surrogate_keys, "day", "quantity", "home_value"
    )
    return lake.table(FACT_TABLE).replace(
        facts.fillna(UNKNOWN_MEMBER_KEY, surrogate_keys)
    )


def _key(master: Master) -> str:
    return f"{master.kind}_key"


def _build_dimension(master: Master, feeds: Feeds) -> DataFrame:
    members = number_rows(master_entries(master, feeds), master.codes, _key(master))
    unknown_member = create_local_dataframe(
        members.sparkSession, [(UNKNOWN_MEMBER_KEY,)], f"{_key(master)} bigint"
    )
    return unknown_member.unionByName(members, allowMissingColumns=True)


def _fact_columns(domain: Domain) -> list[Column | str]:
    return [
        "id",
        *conformed_columns(
            domain, [code for master in MASTERS for code in master.codes]
        ),
        domain.column("business_date").cast("date").alias("day"),
        to_number(domain.column("quantity")).cast(AMOUNT_TYPE).alias("quantity"),
        line_value(domain).cast(PRODUCT_TYPE).alias("home_value"),
    ]
