"""Master lists: one canonical name per code, derived from transaction lines.

The source has no master data and names are often truncated on entry, so the survivorship rule
keeps the longest name, regardless of frequency or recency. Codes are not normalized.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from procure_spark.operators.conform import Feeds, union_conformed
from procure_spark.operators.survivors import longest_names


@dataclass(frozen=True)
class Master:
    """A master list definition. ``codes`` form the natural key; ``names`` match by position."""

    kind: str
    codes: tuple[str, ...]
    names: tuple[str, ...]

    @property
    def view(self) -> str:
        return f"{self.kind}_master_main"

    @property
    def columns(self) -> list[str]:
        return [column for pair in zip(self.codes, self.names) for column in pair]


SUPPLIERS = Master("supplier", ("supplier_code",), ("supplier_name",))
DEPARTMENTS = Master("department", ("department_code",), ("department_name",))
COSTS = Master("cost", ("cost_code",), ("cost_project_name",))
ITEMS = Master(
    "item", ("item_category_code", "item_code"), ("item_category_name", "item_name")
)
MASTERS = (SUPPLIERS, DEPARTMENTS, COSTS, ITEMS)


def master_entries(master: Master, feeds: Feeds) -> DataFrame:
    """Return unsorted master records. All names in a record come from the same source line."""
    candidates = union_conformed(feeds, master.columns).dropna(subset=master.codes)
    canonical = candidates.groupBy(*master.codes).agg(
        longest_names(*master.names).alias("winner")
    )
    return canonical.select(*master.codes, "winner.*").select(*master.columns)


def build_master(master: Master, feeds: Feeds) -> DataFrame:
    """Build the master list, sorted by its code columns."""
    return master_entries(master, feeds).orderBy(*master.codes)


def refresh_master(master: Master, existing: DataFrame, new_feeds: Feeds) -> DataFrame:
    """Merge new lines into an existing master list; the result matches a full rebuild.

    ``change`` marks each record as ``'new'``, ``'renamed'`` or ``'same'`` relative to ``existing``.
    """
    names = struct(*master.names)
    incoming = union_conformed(new_feeds, master.columns).dropna(subset=master.codes)
    candidates = existing.select(*master.columns, names.alias("stored")).unionByName(
        incoming, allowMissingColumns=True
    )
    canonical = candidates.groupBy(*master.codes).agg(
        longest_names(*master.names).alias("winner"), F.max("stored").alias("stored")
    )
    change_type = (
        when(col("stored").isNull(), "new")
        .when(col("stored") == names, "same")
        .otherwise("renamed")
    )
    records = canonical.select(*master.codes, "stored", "winner.*")
    return records.select(*master.columns, change_type.alias("change"))
