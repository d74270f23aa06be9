"""Feed definitions: purchase-order, goods-receipt and stock-issue lines, plus configured feeds.

Every feed has a ``bigint`` id and an update timestamp, and timestamps have no time zone. In the
three built-in feeds, all other columns except the business date are strings, including amounts
and quantities.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructField, StructType

MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Domain:
    """A feed's source table, schema and mapping from canonical to source column names."""

    name: str
    source_table: str
    columns: tuple[str, ...]
    natural_key: tuple[str, ...] = ()
    spellings: Mapping[str, str] = field(default_factory=dict, hash=False)
    id_column: str = "id"
    stamp_column: str = "last_updated"
    types: Mapping[str, str] = field(default_factory=dict, hash=False)
    """SQL types of any additional non-string columns."""
    target_database: str | None = None
    """Database in which the silver table is registered; defaults to the lake's database."""
    target_table: str | None = None
    """Name of the silver table; defaults to the feed name."""
    alias: str | None = None
    """Name of the view over the silver table; defaults to the source table name."""

    @property
    def silver_table(self) -> str:
        return (self.target_table or self.name).lower()

    @property
    def alias_view(self) -> str:
        return (self.alias or self.source_table).lower()

    @property
    def cursor_order(self) -> tuple[str, str]:
        return self.stamp_column, self.id_column

    @property
    def time_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.columns if self.type_of(name) == "timestamp_ntz"
        )

    @property
    def business_columns(self) -> tuple[str, ...]:
        """The columns set by writers: all except the id and the update timestamp."""
        return tuple(name for name in self.columns if name not in self.cursor_order)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.business_columns if name not in self.time_columns
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c, _parse_data_type(self.type_of(c))) for c in self.columns]
        )

    def type_of(self, column: str) -> str:
        if column == self.id_column:
            return "bigint"
        is_timestamp = column in (self.stamp_column, self.name_of("business_date"))
        return "timestamp_ntz" if is_timestamp else self.types.get(column, "string")

    def name_of(self, canonical_name: str) -> str:
        return self.spellings.get(canonical_name, canonical_name)

    def has(self, canonical_name: str) -> bool:
        return self.name_of(canonical_name) in self.columns

    def column(self, canonical_name: str) -> Column:
        """Return this feed's column for a canonical name, or a null string if it has none."""
        if not self.has(canonical_name):
            return lit(None).cast("string")
        return col(self.name_of(canonical_name))


# Table names, columns (in table order) and unique keys of the source database.
PUR = Domain(
    name="PUR",
    source_table="pur_order_daily_main",
    columns=(
        "id",
        "order_date",
        "supplier_code",
        "supplier_name",
        "item_category_code",
        "item_category_name",
        "item_code",
        "item_name",
        "um",
        "order_number",
        "entered_by_name",
        "indent_number",
        "department",
        "department_name",
        "cost_project",
        "cost_project_name",
        "currency_code",
        "currency_name",
        "exchange_rate",
        "stock_type_name",
        "order_value",
        "order_quantity",
        "bal_qty",
        "rate",
        "last_updated",
    ),
    natural_key=(
        "order_date",
        "item_code",
        "order_number",
        "department",
        "cost_project",
    ),
    spellings={
        "business_date": "order_date",
        "document_number": "order_number",
        "department_code": "department",
        "cost_code": "cost_project",
        "quantity": "order_quantity",
        "amount": "order_value",
    },
)

GRN = Domain(
    name="GRN",
    source_table="grn_daily_main",
    columns=(
        "id",
        "grn_date",
        "supplier_code",
        "supplier_name",
        "item_ctag_code",
        "item_ctag_name",
        "item_code",
        "item_name",
        "um",
        "stock_type_name",
        "grn_number",
        "purchase_order_number",
        "department",
        "department_name",
        "indent_number",
        "currency_code",
        "exchange_rate",
        "cost_project",
        "cost_project_name",
        "currency_name",
        "challan_qty",
        "rate",
        "net_amount",
        "last_updated",
    ),
    natural_key=(
        "grn_date",
        "item_code",
        "grn_number",
        "purchase_order_number",
        "department",
        "cost_project",
    ),
    spellings={
        "business_date": "grn_date",
        "document_number": "grn_number",
        "order_number": "purchase_order_number",
        "item_category_code": "item_ctag_code",
        "item_category_name": "item_ctag_name",
        "department_code": "department",
        "cost_code": "cost_project",
        "quantity": "challan_qty",
        "amount": "net_amount",
    },
)

ISSUE = Domain(
    name="ISSUE",
    source_table="issue_daily_main",
    columns=(
        "id",
        "issue_date",
        "item_category_code",
        "item_category_name",
        "department_code",
        "department_name",
        "item_code",
        "cost_centre_code",
        "cost_name",
        "item_name",
        "um",
        "quantity",
        "rate",
        "value",
        "last_updated",
    ),
    natural_key=("issue_date", "item_code", "cost_centre_code", "department_code"),
    spellings={
        "business_date": "issue_date",
        "cost_code": "cost_centre_code",
        "cost_project_name": "cost_name",
        "amount": "value",
    },
)

DOMAINS = (PUR, GRN, ISSUE)


def configured_domains(feed_configs: Iterable[Mapping[str, Any]]) -> tuple[Domain, ...]:
    """Return the built-in feeds plus those in ``feed_configs``, typically loaded from JSON.

    Each config has the fields of ``Domain``, with ``columns`` mapping each name to its type.
    """
    domains = list(DOMAINS)
    for config in feed_configs:
        types = dict(config["columns"])
        key = tuple(config.get("natural_key", ()))
        domain = Domain(
            **{**config, "columns": tuple(types), "types": types, "natural_key": key}
        )
        if missing := set(domain.cursor_order) - set(domain.schema.names):
            raise ValueError(
                f"feed {domain.name} does not list its columns {sorted(missing)}"
            )
        for other in domains:
            if any(
                name == other_name
                for name, other_name in zip(
                    _domain_identifiers(domain), _domain_identifiers(other)
                )
            ):
                raise ValueError(f"feeds {domain.name} and {other.name} share a name")
        domains.append(domain)
    return tuple(domains)


def domain_named(
    name: str | Domain | None, domains: Sequence[Domain] = DOMAINS
) -> Domain:
    """Look up a feed by name (case- and whitespace-sensitive); a ``Domain`` is returned as is."""
    if isinstance(name, Domain):
        return name
    for domain in domains:
        if domain.name == name:
            return domain
    names = ", ".join(domain.name for domain in domains)
    raise ValueError(f"missing or unknown domain {name!r}; expected one of {names}")


def _domain_identifiers(domain: Domain) -> tuple[str, str, str]:
    return domain.name.lower(), domain.silver_table, domain.alias_view


def _parse_data_type(sql_name: str) -> DataType:
    """Parse a SQL type name without the Spark session that ``DataType.fromDDL`` requires."""
    name = {"bigint": "long", "int": "integer", "smallint": "short"}.get(
        sql_name, sql_name
    )
    return StructField.fromJson({"name": "", "type": name}).dataType
