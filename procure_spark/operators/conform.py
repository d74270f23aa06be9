"""Conform the feeds to a common schema and union them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, length, lit, pmod, trim, xxhash64

from procure_spark.domains import Domain
from procure_spark.functions.parsing import to_declared_type

Feeds = Mapping[Domain, DataFrame]

# Join key between receipts and order lines: the trimmed order number and item code.
ORDER_KEY = ("order_key", "item_key")
ORDER_BUCKETS = 4_096
_SERIAL_DIGITS = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def conformed_columns(domain: Domain, concepts: Iterable[str]) -> list[Column]:
    """Return the feed's source columns aliased to the canonical names in ``concepts``."""
    return [domain.column(concept).alias(concept) for concept in concepts]


def union_conformed(feeds: Feeds, concepts: Sequence[str]) -> DataFrame:
    """Union the conformed ``concepts`` columns, skipping feeds that lack any of them."""
    return union_all(
        df.select(*conformed_columns(domain, concepts))
        for domain, df in feeds.items()
        if all(domain.has(concept) for concept in concepts)
    )


def union_feeds(
    feeds: Feeds, columns: Callable[[Domain], Iterable[Column | str]]
) -> DataFrame:
    """Union all feeds, selecting a ``domain`` column plus ``columns(domain)`` from each."""
    return union_all(
        df.select(lit(domain.name).alias("domain"), *columns(domain))
        for domain, df in feeds.items()
    )


def with_declared_types(raw_df: DataFrame, domain: Domain) -> DataFrame:
    """Cast raw string columns to their declared types. Unparseable values become null."""
    cols_to_cast = [name for name in domain.columns if domain.type_of(name) != "string"]
    return raw_df.withColumns(
        {name: to_declared_type(domain, name) for name in cols_to_cast}
    )


def with_order_key(df: DataFrame, domain: Domain) -> DataFrame:
    """Add the order key. Only surrounding spaces are trimmed; blanks stay as empty strings."""
    key_exprs = [trim(domain.column("order_number")), trim("item_code")]
    return df.withColumns(dict(zip(ORDER_KEY, key_exprs)))


def with_filled_order_key(df: DataFrame, domain: Domain) -> DataFrame:
    """Add the order key and drop rows where either key column is null or blank."""
    order_key, item_key = (col(name) for name in ORDER_KEY)
    return with_order_key(df, domain).filter((order_key != "") & (item_key != ""))


def order_bucket() -> Column:
    """Return the order key's hash bucket, which partitions tables read and rewritten by key.

    Order numbers are sequential, and daily changes mostly affect recent orders. The trailing
    digits are excluded from the hash so that those orders fall into a few buckets.
    """
    prefix = left("order_key", length("order_key") - _SERIAL_DIGITS)
    return pmod(xxhash64(prefix), lit(ORDER_BUCKETS)).cast("string")
