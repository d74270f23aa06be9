from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from procure_spark.operators import ordered
from procure_spark.operators.asof import join_as_of
from procure_spark.operators.components import connected_components
from procure_spark.operators.quantiles import cumulative_histogram, percentile
from procure_spark.operators.recurrence import with_recurrence
from procure_spark.operators.skew import HotKeys, lookup, join_many_to_many
from procure_spark.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
)

SCHEMA = "key string, id bigint, value bigint"


def generate_skewed_rows(num_rows=300, seed=1):
    rng = Random(seed)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(30)}"]),
            row_id,
            rng.choice([None, *range(-3, 9)]),
        )
        for row_id in rng.sample(range(10 * num_rows), num_rows)
    ]


def test_detects_hot_keys_including_null(spark, small_keys_are_hot):
    df = create_local_dataframe(spark, generate_skewed_rows(), SCHEMA)
    hot_df = df.filter(HotKeys.find(df, ["key"]).match())
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(None,), ("hot",)]
    assert not HotKeys.find(df.filter("id < 0"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_builtin_join(spark, small_keys_are_hot, how):
    fact_df = create_local_dataframe(spark, generate_skewed_rows(), SCHEMA)
    dim_df = create_local_dataframe(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, n int"
    )
    assert collect_sorted_rows(
        lookup(fact_df, dim_df, ["key"], how)
    ) == collect_sorted_rows(fact_df.join(dim_df, "key", how))


def test_join_many_to_many_matches_builtin_join_when_both_sides_are_skewed(
    spark, small_keys_are_hot
):
    left = create_local_dataframe(spark, generate_skewed_rows(), SCHEMA)
    right = create_local_dataframe(
        spark, generate_skewed_rows(90, seed=2), "key string, other bigint, more bigint"
    )
    joined_df = join_many_to_many(
        left, right, ["key"], *HotKeys.find_in_both(left, right, ["key"])
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key")
    )


def test_scans_match_builtin_window_functions(spark, either_plan):
    df = create_local_dataframe(spark, generate_skewed_rows(), SCHEMA)
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("id")
    cases = [
        (ordered.position(), row_number().over(ordered_window)),
        (ordered.running_sum("value"), F.sum("value").over(ordered_window)),
        (ordered.running_min("value"), F.min("value").over(ordered_window)),
        (ordered.running_max("value"), F.max("value").over(ordered_window)),
        (ordered.group_sum("value"), F.sum("value").over(group_window)),
        (ordered.group_min("value"), F.min("value").over(group_window)),
        (ordered.previous_row("value"), lag(struct("value")).over(ordered_window)),
        (ordered.next_row("value"), lead(struct("value")).over(ordered_window)),
    ]
    scans = {f"scan_{index}": scan for index, (scan, _) in enumerate(cases)}
    expected_df = df.select("*", *[window_expr for _, window_expr in cases])
    assert collect_sorted_rows(
        ordered.scan_groups(df, ["key"], ["id"], scans)
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_are_consecutive_across_partitions(spark, unmerged_shuffles):
    rows = generate_skewed_rows()
    df = create_local_dataframe(spark, rows, SCHEMA).repartition(7)
    ids = sorted(row_id for _, row_id, _ in rows)
    numbered_df = ordered.number_rows(df, ["id"], "n", after=2**40)
    assert collect_sorted_rows(numbered_df, "n id") == list(
        enumerate(ids, start=2**40 + 1)
    )

    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        ordered.number_rows(df, ["id"], "n", keys=["key"])
    ) == collect_sorted_rows(expected_df)


def test_percentiles_are_exact(spark, either_plan):
    rows = generate_skewed_rows()
    histogram = cumulative_histogram(
        create_local_dataframe(spark, rows, SCHEMA), ["key"], "value"
    )
    for key, actual in histogram.groupBy("key").agg(percentile("value", 90)).collect():
        values = sorted(value for k, _, value in rows if k == key and value is not None)
        assert actual == (values[-(-9 * len(values) // 10) - 1] if values else None)


@pytest.mark.parametrize("else_next", [False, True])
def test_as_of_join_matches_brute_force_reference(spark, small_keys_are_hot, else_next):
    rows = generate_skewed_rows()
    events = generate_skewed_rows(120, seed=2)
    expected = []
    for key, row_id, time in rows:
        key_events = sorted(
            (t, i) for k, i, t in events if k == key and None not in (k, t)
        )
        prior_events = [
            event for event in key_events if time is not None and event[0] <= time
        ]
        fallback = key_events[0] if key_events and else_next else None
        expected.append(
            (key, row_id, time, prior_events[-1] if prior_events else fallback)
        )
    input_dfs = (create_local_dataframe(spark, data, SCHEMA) for data in (rows, events))
    assert_same_rows(
        join_as_of(*input_dfs, ["key"], "value", "event", else_next).collect(), expected
    )


def test_recurrence_keeps_state_across_batches_and_resets_per_group(spark):
    rng = Random(3)
    steps = [
        (
            min(step // 12_000, 1) * (step % 50),
            step,
            rng.choice([1.0, 1.0, 0.999, 1e-9]),
            0.5,
        )
        for step in range(13_000)
    ]
    df = create_local_dataframe(
        spark, steps, "key int, step int, factor double, term double"
    )
    actual_df = with_recurrence(
        df, ["key"], ["step"], "value", col("factor"), col("term")
    )

    state_by_key, expected = {}, []
    for key, step, factor, term in steps:
        state_by_key[key] = factor * state_by_key.get(key, 0.0) + term
        expected.append((step, state_by_key[key]))
    assert_same_rows(actual_df.select("step", "value").collect(), expected)


def test_connected_components_handles_long_path_star_and_isolated_nodes(spark):
    rng = Random(4)
    path_nodes = rng.sample(range(1000, 2000), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(7, leaf) for leaf in range(200)],
        (500, 500),
        (501, 501),
    ]
    rng.shuffle(edges)
    edges_df = create_local_dataframe(spark, edges, "a bigint, b bigint")
    components_df = connected_components(edges_df, edges_per_chunk=64)
    assert_same_rows(components_df.collect(), reference_connected_components(edges))
