"""Row-level column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 row hash, so rows can be compared without shuffling their values.

    The values are serialized as a JSON array first, which distinguishes null from the empty
    string and keeps field boundaries unambiguous.
    """
    values = ", ".join(f"string(`{name}`)" for name in columns)
    return expr(f"unhex(sha2(to_json(array({values})), 256))")


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if none of the columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so ``value`` is evaluated once per row, even if filters use it.

    Spark pushes a filter below a projection by inlining the projected expression into it. It
    cannot do so with the output of a generator.
    """
    return explode(array(value))
