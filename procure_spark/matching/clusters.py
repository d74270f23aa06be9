"""Cluster duplicate suppliers and related purchase documents using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    nullif,
    split,
)

from procure_spark.domains import Domain
from procure_spark.functions.text import trim_to_null, plain_name
from procure_spark.operators.components import connected_components
from procure_spark.operators.conform import Feeds, union_conformed, union_feeds
from procure_spark.operators.skew import lookup
from procure_spark.session import materialize

_DOCUMENT_TYPES = {
    "order": "order_number",
    "indent": "indent_number",
    "receipt": "grn_number",
}


def cluster_suppliers(feeds: Feeds) -> DataFrame:
    """Cluster supplier codes that share a normalised name, directly or transitively."""
    suppliers = union_conformed(feeds, ["supplier_code", "supplier_name"]).filter(
        "trim(supplier_code) != ''"
    )
    name = nullif(plain_name("supplier_name"), lit("")).alias("name")
    supplier_names = materialize(
        suppliers.distinct().select(col("supplier_code").alias("a"), name)
    )

    # Linking each code to its name's smallest code connects them all, with one edge per code.
    min_codes = supplier_names.dropna().groupBy("name").agg(F.min("a").alias("anchor"))
    edges = lookup(supplier_names, min_codes, ["name"]).select(
        "a", coalesce("anchor", "a").alias("b")
    )
    return connected_components(edges).toDF(
        "supplier_code", "cluster_code", "cluster_size"
    )


def build_document_chains(feeds: Feeds) -> DataFrame:
    """Group the requisitions, orders and receipts that are referenced together on any line."""

    def build_document_keys(domain: Domain) -> list[Column]:
        return [
            concat(lit(f"{doc_type}:"), trim_to_null(domain.column(concept))).alias(
                doc_type
            )
            for doc_type, concept in _DOCUMENT_TYPES.items()
        ]

    edges = union_feeds(feeds, build_document_keys).select(
        explode(array(*_DOCUMENT_TYPES)).alias("a"),
        coalesce(*_DOCUMENT_TYPES).alias("b"),
    )
    doc_type, doc_number = (split("node", ":", 2)[i] for i in (0, 1))
    return connected_components(edges.dropna()).select(
        doc_type.alias("doc_type"),
        doc_number.alias("doc_number"),
        col("component").alias("chain_id"),
        col("component_size").alias("chain_size"),
    )
