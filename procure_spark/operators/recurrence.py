"""First-order linear recurrences, which window functions cannot express."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, when
from pyspark.sql.types import DoubleType, StructField, StructType


def with_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    factor: Column,
    term: Column,
) -> DataFrame:
    """Add ``name = factor * (name of the previous row) + term``, starting from 0 in each group.

    ``factor`` must be between 0 and 1, and neither it nor ``term`` may be null. Each group is
    processed in batches by a single task, so pre-aggregate large groups, e.g. to one row per day.
    """

    def solve_recurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_value = 0.0
        for batch in batches:
            factors = np.array(batch["_factor"])
            values = np.array(batch["_term"])
            # Prefix scan: each pass doubles the number of rows accumulated into each value.
            stride = 1
            while stride < len(values):
                values[stride:] += factors[stride:] * values[:-stride]
                factors[stride:] = factors[stride:] * factors[:-stride]
                stride *= 2
            values += factors * last_value
            last_value = values[-1] if len(values) else last_value
            yield batch.drop_columns(["_factor", "_term"]).append_column(
                name, pa.array(values)
            )

    is_first_row = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    coefficients_df = df.withColumns(
        {
            "_factor": when(is_first_row, 0.0).otherwise(factor.cast("double")),
            "_term": term.cast("double"),
        }
    )
    schema = StructType([*df.schema, StructField(name, DoubleType())])
    return coefficients_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        solve_recurrence, schema
    )
