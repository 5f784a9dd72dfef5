import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import create_shuffled_df, generate_disordered_events, percentile
from tests.comparing import assert_rows
from tideline import percentiles
from tideline.functions.aggregates import count
from tideline.operators.percentiles import percentile_curve
from tideline.operators.ranges import RANGE, Ranges
from tideline.operators.running import (
    Frame,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)

pytestmark = pytest.mark.usefixtures("finely_split")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_builtin_window_functions(spark, keys):
    df = create_shuffled_df(spark, generate_disordered_events(1))
    aggregates = {
        f"{agg_func.__name__}_{frame.name}": agg_func("event_ms", frame)
        for agg_func in (running_max, running_min, running_sum)
        for frame in Frame
    }
    window_spec = Window.partitionBy(*keys).orderBy("seq")
    expected_columns = {
        name: agg.aggregate(agg.value).over(window_spec.rowsBetween(*agg.frame.value))
        for name, agg in aggregates.items()
    }
    assert_rows(
        with_running_aggregates(df, ["seq"], aggregates, keys),
        df.withColumns(expected_columns).collect(),
    )


def test_running_aggregates_handle_empty_input(spark):
    assert_rows(
        with_running_aggregates(
            create_shuffled_df(spark, []), ["seq"], {"top": running_max("value")}
        ),
        [],
    )


def test_range_partitions_are_balanced_with_hot_key_and_skewed_sort_column(spark):
    row_id = F.col("id")
    df = spark.range(90_000).select(
        F.when(row_id % 3 > 0, row_id % 1000).alias("key"),
        F.when(row_id < 10, row_id * 10**17).otherwise(row_id).alias("seq"),
    )
    partitioner = Ranges.sample(df, ["seq"], ["key"], n_ranges=30)
    partition_sizes = [
        row["count"] for row in partitioner.number(df).groupBy(RANGE).count().collect()
    ]
    assert len(partition_sizes) == 30
    assert max(partition_sizes) < 1.5 * 3000


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (range(1, 11), {-5: 1, 0: 1, 50: 5, 90: 9, 99: 10, 100: 10, 120: 10}),
        ([5, 1, None, 3, 2, 4], {0: 1, 50: 3}),
        (range(1, 101), {7: 8}),
        ([None], {50: None}),
        ([], {50: None}),
    ],
)
def test_percentiles_use_nearest_rank(spark, values, expected):
    df = create_shuffled_df(spark, [(value,) for value in values], "value bigint")
    percents = {f"p{i}": percent for i, percent in enumerate(expected)}
    assert_rows(percentiles(df, [], "value", percents), [tuple(expected.values())])


def test_grouped_percentiles_with_nulls_and_hot_key(spark):
    events = generate_disordered_events(2)
    expected = []
    for key in {event.key for event in events}:
        values = [e.value for e in events if e.key == key and e.value is not None]
        expected.append(
            (key, len(values), percentile(values, 50), percentile(values, 99))
        )
    percents = {"p50": 50, "p99": 99}
    extra_aggregates = {"n": count("value")}
    assert_rows(
        percentiles(
            create_shuffled_df(spark, events),
            ["key"],
            "value",
            percents,
            extra_aggregates,
        ),
        expected,
    )


@pytest.mark.parametrize("n_values", [0, 3, 100, 700])
def test_percentile_curve(spark, n_values):
    values = random.Random(n_values).choices(range(-200, 200), k=n_values)
    curve_df = percentile_curve(
        create_shuffled_df(spark, [(v,) for v in values], "value bigint"), "value"
    )
    expected = [
        (q, n_values, percentile(values, q) if values else None) for q in range(101)
    ]
    assert_rows(curve_df, expected)
