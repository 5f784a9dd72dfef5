"""Tests for creating, merging and persisting the state of user-defined Python aggregators."""

import json
import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import (
    Event,
    create_shuffled_df,
    commonest_band,
    generate_disordered_events,
)
from tests.comparing import assert_rows
from tests.feeding import run_with_restarts
from tideline import (
    Aggregator,
    HoldBack,
    Session,
    Sliding,
    Tumbling,
    WindowedQuery,
    WindowedRun,
    WindowTable,
    aggregate_windows,
)
from tideline.functions import aggregates
from tideline.functions.aggregates import (
    aggregate_states,
    partial_agg_exprs,
    finish,
    build_measures,
    merge_agg_exprs,
)
from tideline.functions.histogram import HistogramMode
from tideline.sinks.commits import IncompatibleStateError


@dataclass(frozen=True)
class MergeTrackingAggregator(Aggregator):
    """Track the row count, the number of partial states and the maximum merge fan-in per task."""

    returns = "struct<n_rows: bigint, n_partials: bigint, widest: bigint>"

    def empty(self):
        return {"n_rows": 0, "n_partials": 1, "widest": 1}

    def add(self, state, value):
        return state | {"n_rows": state["n_rows"] + 1}

    def merge(self, state, other):
        fan_in = state.get("width", 1) + 1
        sums = {name: state[name] + other[name] for name in ("n_rows", "n_partials")}
        return sums | {
            "widest": max(state["widest"], other["widest"], fan_in),
            "width": fan_in,
        }

    def result(self, state):
        return state

    def encode(self, state):
        return json.dumps({name: state[name] for name in self.empty()}).encode()

    def decode(self, data):
        return json.loads(data)


def measures_with_histogram(max_bands=4):
    return build_measures("value", "sum") | {
        "band": HistogramMode(max_bands).over("value")
    }


def four_bands(values):
    return commonest_band(values, 4)


NUMBERS = st.one_of(
    st.floats(), st.floats(-40, 40), st.integers(-9, 9).map(float), st.none()
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(NUMBERS, max_size=12), min_size=1, max_size=4),
    st.sampled_from([1, 9]),
)
def test_histogram_is_independent_of_batching_and_merge_order(parts, repeats):
    sketch, parts = HistogramMode(4), [part * repeats for part in parts]
    states = [
        sketch.add_all(sketch.empty(), pa.array(part, pa.float64())) for part in parts
    ]
    values = [value for part in parts for value in part]
    state = reduce(sketch.merge, reversed(states))
    assert (
        state == reduce(sketch.add, values, sketch.empty()) and len(state.counts) <= 4
    )
    finite_values = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    if max(map(abs, finite_values), default=0) < 1e30:
        assert sketch.result(state) == (
            four_bands(finite_values) if finite_values else None
        )


def test_histogram_widens_bins_only_above_limit_and_lowest_bin_wins_ties():
    sketch = HistogramMode(2)
    two_bin_state = reduce(sketch.add, [-0.5, 3.0], sketch.empty())
    assert sketch.result(two_bin_state) == (1.0, -1.0, 1)
    assert sketch.result(sketch.add(two_bin_state, 0.0)) == (4.0, 0.0, 2)


@pytest.mark.parametrize("windows", [Sliding(700, 100), Session(90)], ids=repr)
def test_batch_query_and_restarted_run_match_brute_force(
    spark, folder, finely_split, windows
):
    events = generate_disordered_events(31, 600)
    query = WindowedQuery(["key"], windows, measures_with_histogram(), HoldBack(150))
    expected = brute_force.run(events, windows, 150).window_rows(sum, four_bands)
    assert_rows(query.evaluate(create_shuffled_df(spark, events)).windows, expected)
    run = run_with_restarts(spark, query, folder, [events[:310], events[310:]])
    assert_rows(run.windows().drop("closed_by"), expected)


def test_event_bridging_two_stored_sessions_merges_their_sketches(spark, folder):
    def open_table(max_bands):
        return WindowTable(
            spark, folder, ["key"], Session(100), measures_with_histogram(max_bands)
        )

    open_table(2).upsert(
        create_shuffled_df(spark, [Event(1, "z", 1.0, 0), Event(2, "z", 6.0, 150)]), 0
    )
    open_table(2).upsert(create_shuffled_df(spark, [Event(3, "z", 7.5, 75)]), 1)
    assert_rows(open_table(2).results(), [("z", 0, 250, 3, 14.5, (2.0, 6.0, 2))])
    with pytest.raises(IncompatibleStateError):
        open_table(3)


def test_hot_key_is_preaggregated_per_task_and_merged_with_bounded_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(aggregates, "FAN_IN", 4)
    key = F.when(F.col("id") % 3 > 0, "hot").alias("key")
    events_df = spark.range(240_000, numPartitions=12).select(
        "id", key, F.lit(0).alias("event_ms")
    )
    actual_df = aggregate_windows(
        events_df, ["key"], Tumbling(10), {"made": MergeTrackingAggregator().over("id")}
    )
    assert_rows(
        actual_df.select("key", "made.*"),
        [("hot", 160_000, 12, 4), (None, 80_000, 12, 4)],
    )


def test_rejects_incompatible_aggregate_states(spark, folder):
    events_df = create_shuffled_df(spark, [Event(1, "z", 1.0, 0)])
    compatible_df, incompatible_df = (
        aggregate_states(events_df, ["key"], measures_with_histogram(max_bands))
        for max_bands in (4, 5)
    )
    with pytest.raises(PythonException, match="another aggregate"):
        compatible_df.union(incompatible_df).groupBy("key").agg(
            *merge_agg_exprs(measures_with_histogram())
        ).collect()
    with pytest.raises(PythonException, match="another aggregate"):
        finish(incompatible_df, measures_with_histogram()).collect()

    WindowedRun(
        spark, WindowedQuery(["key"], Tumbling(9), measures_with_histogram(4)), folder
    ).process(events_df, 0)
    with pytest.raises(IncompatibleStateError):
        WindowedRun(
            spark,
            WindowedQuery(["key"], Tumbling(9), measures_with_histogram(5)),
            folder,
        )
    with pytest.raises(ValueError, match="made of Columns"):
        partial_agg_exprs(measures_with_histogram())
