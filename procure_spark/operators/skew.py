"""Hot key detection and salted joins for skewed data.

A blanket order, a staple item or a missing code can each account for a large share of a table.
Spark's adaptive skew handling does not cover such a key when the other side of the join is an
aggregate, when it is on the right of a left join, or in a window. Hot keys are therefore detected
up front and salted. Which keys count as hot affects the query plan, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from procure_spark.session import shuffle_partitions, run_concurrently

MIN_HOT_ROWS_SETTING = "spark.procure.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 100
MAX_BROADCAST_ROWS = 1_000_000

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``columns``, as a mapping from key hash to share of rows."""

    columns: tuple[str, ...]
    shares: Mapping[int, float] = field(default_factory=dict)

    @classmethod
    def none(cls, columns: Sequence[str]) -> HotKeys:
        """Return an empty instance, for data known to have no skew."""
        return cls(tuple(columns))

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Find the keys, including null, that exceed half an average shuffle partition of ``df``.

        There are at most two such keys per partition, regardless of table size. Counts are
        estimated from a sample of the key hashes, so no input rows are shuffled.
        """
        spark = df.sparkSession
        max_keys = 2 * shuffle_partitions(spark)
        min_rows = min_hot_rows(spark)
        fraction = min(SAMPLED_ROWS_PER_HOT_KEY / min_rows, 1.0)
        sample_df = df.select(xxhash64(*columns).alias("key")).sample(fraction, seed=0)
        frequent_df = (
            sample_df.rollup("key").count().filter(col("count") >= min_rows * fraction)
        )
        counts = dict(frequent_df.orderBy(desc("count")).take(max_keys + 1))
        total = counts.pop(None, 0)
        return cls(
            tuple(columns),
            {k: n / total for k, n in counts.items() if n * max_keys >= total},
        )

    @classmethod
    def find_in_both(
        cls, left: DataFrame, right: DataFrame, columns: Sequence[str]
    ) -> tuple[HotKeys, HotKeys]:
        """Find the hot keys on both sides of a join concurrently."""
        find = partial(cls.find, columns=columns)
        return tuple(run_concurrently(left.sparkSession, find, [left, right]))

    def __bool__(self) -> bool:
        return bool(self.shares)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.columns, {**self.shares, **other.shares})

    def match(self) -> Column:
        """Return a predicate that is true for hot keys and false (never null) otherwise."""
        if not self.shares:
            return lit(False)
        return xxhash64(*self.columns).isin(sorted(self.shares))

    def salts(self, tasks: int) -> Column:
        """Return the salt bucket count for the row's key: more for a larger share, 1 if not hot."""
        tiers = defaultdict(dict)
        for key, share in self.shares.items():
            tiers[min(4 ** math.ceil(math.log(16 * share * tasks + 1, 4)), 4 * tasks)][
                key
            ] = share
        cases = [
            when(HotKeys(self.columns, keys).match(), n) for n, keys in tiers.items()
        ]
        return coalesce(*cases, lit(1))


def min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed ``fact_df`` to a ``lookup_df`` of any size that has few rows per key.

    Fact rows with a hot key are salted, and the matching lookup rows are replicated for each salt.
    Pass ``hot`` to use hot keys detected on a DataFrame cheaper to compute than ``fact_df``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup is an inner, left, semi or anti join, not {how!r}")
    hot = HotKeys.find(fact_df, keys) if hot is None else hot
    return _salted_join(fact_df, lookup_df, keys, how, hot, HotKeys.none(keys))


def lookup_stored(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` against a narrow stored table, broadcasting it if its row count is small."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return lookup(fact_df, broadcast(lookup_df), keys, how, HotKeys.none(keys))
    hot = HotKeys.find(fact_df if measure_on is None else measure_on, keys)
    return lookup(fact_df, lookup_df, keys, how, hot)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Perform a many-to-many inner join in which either side may have hot keys."""
    only_left = {
        key: n for key, n in hot_left.shares.items() if key not in hot_right.shares
    }
    return _salted_join(
        left, right, keys, "inner", HotKeys(hot_left.columns, only_left), hot_right
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    if not hot_left and not hot_right:
        return left.join(right, list(keys), how)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"both sides must have the same types in {list(keys)} to hash alike"
        )
    left = _add_salt(left, spread=hot_left, copied=hot_right)
    right = _add_salt(right, spread=hot_right, copied=hot_left)
    return left.join(right, [*keys, _SALT], how).drop(_SALT)


def _add_salt(df: DataFrame, spread: HotKeys, copied: HotKeys) -> DataFrame:
    """Salt rows with ``spread`` keys and replicate rows with ``copied`` keys for every salt.

    All other rows get salt 0. The salt is a hash of the row, so task retries are deterministic.
    """
    tasks = shuffle_partitions(df.sparkSession)
    row_salt = pmod(xxhash64(*df.columns), spread.salts(tasks)).cast("int")
    salt = when(spread.match(), row_salt).otherwise(0)
    if not copied:
        return df.withColumn(_SALT, salt)
    all_salts = sequence(lit(0), copied.salts(tasks) - 1)
    return df.withColumn(
        _SALT, explode(when(copied.match(), all_salts).otherwise(array(salt)))
    )
