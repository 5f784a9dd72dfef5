import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.brute_force import create_shuffled_df
from tests.comparing import assert_rows
from tideline import Aggregate
from tideline.functions import aggregates as A
from tideline.functions import sketches


def aggregate_and_merge(spark, parts, aggregates, value_type="double"):
    """Partially aggregate each part, add a null state, then merge the states in two stages."""
    rows = [(part_id, value) for part_id, part in enumerate(parts) for value in part]
    df = create_shuffled_df(spark, rows, f"part bigint, value {value_type}")
    states_df = df.groupBy("part").agg(*A.partial_agg_exprs(aggregates))
    states_df = states_df.unionByName(
        spark.range(-1, 0).toDF("part"), allowMissingColumns=True
    )
    merged_df = states_df.groupBy(F.col("part") % 2).agg(*A.merge_agg_exprs(aggregates))
    return A.finish(merged_df.agg(*A.merge_agg_exprs(aggregates)), aggregates)


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        ([[10.0], [2.0, 2.0, 2.0]], (4, 16.0, 4.0, 2.0, 10.0)),
        ([[3.0, -7.0], [12.0, 0.5], [None]], (5, 8.5, 2.125, -7.0, 12.0)),
        ([[-5.0], [None]], (2, -5.0, -5.0, -5.0, -5.0)),
        ([[None], [None]], (2, None, None, None, None)),
        ([[math.nan], [1.0]], (2, math.nan, math.nan, 1.0, math.nan)),
    ],
)
def test_merged_built_in_aggregates_match_single_pass_results(spark, parts, expected):
    aggregates = A.build_measures("value", "sum", "avg", "min", "max")
    assert_rows(aggregate_and_merge(spark, parts, aggregates), [expected])


def test_dispersion_aggregates_are_numerically_stable(spark):
    rng = random.Random(3)
    parts = [[1e6 + rng.random() + i for _ in range(1 + i * 7)] for i in range(6)]
    values = [value for part in parts for value in part]
    aggregates = {
        "stddev": A.sample_stddev("value"),
        "range": A.value_range("value"),
        "rms": A.root_mean_square("value"),
    }
    rms = math.sqrt(statistics.fmean(value**2 for value in values))
    expected = (statistics.stdev(values), max(values) - min(values), rms)
    assert_rows(aggregate_and_merge(spark, [*parts, [None]], aggregates), [expected])


@pytest.mark.parametrize(
    ("parts", "expected"),
    [([[0.1] * 3, [0.1] * 7, [0.1]], 0.0), ([[0.1], [None]], None), ([[None]], None)],
)
def test_stddev_of_constant_or_too_few_values(spark, parts, expected):
    assert (
        aggregate_and_merge(spark, parts, {"stddev": A.sample_stddev("value")}).first()[
            0
        ]
        == expected
    )


def test_stddev_of_constant_values_is_zero_across_partitions(spark):
    df = spark.range(30_000, numPartitions=7).select(
        (F.col("id") % 997 / 100).alias("value")
    )
    aggregates = {"stddev": A.sample_stddev("value")}
    stddev_df = A.finish(
        df.groupBy("value").agg(*A.partial_agg_exprs(aggregates)), aggregates
    )
    assert stddev_df.agg(F.max("stddev")).first()[0] == 0


def test_custom_aggregate_uses_supplied_add_merge_and_result(spark):
    product = Aggregate("product", add=F.sum(F.log("value")), merge=F.sum, result=F.exp)
    assert_rows(
        aggregate_and_merge(spark, [[2.0, 3.0], [4.0]], {"product": product}), [(24.0,)]
    )


def test_merged_sketches_stay_within_error_bounds(spark):
    values = random.Random(5).sample(range(60_000), 60_000)
    parts = [values[:25_000], values[25_000:], [None]]
    aggregates = {
        "distinct": sketches.approx_distinct("value"),
        "ranks": sketches.approx_percentiles("value", {"p50": 50, "p99": 99}),
    }
    row = aggregate_and_merge(spark, parts, aggregates, "bigint").first()
    assert row["distinct"] == pytest.approx(60_000, rel=0.03)
    assert tuple(row["ranks"]) == pytest.approx((30_000, 59_400), abs=300)


def test_sketches_handle_all_null_input(spark):
    aggregates = {
        "distinct": sketches.approx_distinct("value"),
        "ranks": sketches.approx_percentiles("value", {"p50": 50}),
    }
    assert_rows(aggregate_and_merge(spark, [[None]], aggregates, "bigint"), [(0, None)])


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    item = (
        F.when(bucket < 20, "two percent")
        .when(bucket < 34, "too rare")
        .otherwise(F.hex("id"))
    )
    df = spark.range(200_000, numPartitions=8).select(item.alias("item"))
    (actual,) = df.agg(sketches.frequent_items("item", 0.0175, 0.002)).first()
    assert dict(actual) == {"two percent": pytest.approx(4000, abs=400)}
