"""Tests for exact percentiles computed from mergeable window state."""

from functools import partial

import pytest

from tests import brute_force
from tests.brute_force import (
    Event,
    create_shuffled_df,
    generate_disordered_events,
    percentile,
)
from tests.comparing import assert_rows
from tests.feeding import run_with_restarts
from tideline import HoldBack, PercentileQuery, Session, Sliding, Tumbling, WindowedRun
from tideline.functions.aggregates import build_measures
from tideline.sinks.commits import IncompatibleStateError

PERCENTS = {"p0": 0, "p50": 50, "p99": 99}


def query(windows, lateness_ms, value="value"):
    watermark = None if lateness_ms is None else HoldBack(lateness_ms)
    aggregates = build_measures("value", "sum")
    return PercentileQuery(
        ["key"], windows, aggregates, watermark, value=value, percents=PERCENTS
    )


@pytest.mark.parametrize(
    "windows, lateness_ms",
    [(Sliding(900, 600), 150), (Session(90), 150), (Session(90), None)],
    ids=repr,
)
def test_batch_evaluation_and_restarted_run_match_brute_force(
    spark, folder, finely_split, windows, lateness_ms
):
    events = [
        e._replace(value=e.value and e.value // 5)
        for e in generate_disordered_events(51, 600)
    ]
    percentile_funcs = (
        partial(percentile, percent=percent) for percent in PERCENTS.values()
    )
    reference = brute_force.run(events, windows, lateness_ms)
    expected = reference.window_rows(sum, *percentile_funcs)
    percentile_query = query(windows, lateness_ms)
    assert_rows(
        percentile_query.evaluate(create_shuffled_df(spark, events)).windows, expected
    )
    run = run_with_restarts(
        spark, percentile_query, folder, [events[:310], events[310:]]
    )
    assert_rows(run.windows().drop("closed_by"), expected)
    assert_rows(run.late(), reference.late_rows())


def test_state_has_one_row_per_distinct_value_and_is_evicted_on_window_close(
    spark, folder
):
    run = WindowedRun(spark, query(Tumbling(1000), 0), folder)
    values = [1.0] * 500 + [2.0] * 490 + [3.0] * 10 + [None] * 7
    run.process(
        create_shuffled_df(
            spark, [Event(seq, "z", v, 999) for seq, v in enumerate(values)]
        ),
        0,
    )
    assert (run.journal.state().count(), run.summary().n_windows) == (4, 0)
    run.process(create_shuffled_df(spark, [Event(5000, "z", None, 1000)]), 1)
    assert run.journal.state().count() == 1
    run.flush()
    closed_window = ("z", 0, 1000, 1007, 1510.0, 1.0, 1.0, 2.0, "watermark")
    assert_rows(
        run.windows(), [closed_window, ("z", 1000, 2000, 1, *[None] * 4, "flush")]
    )
    with pytest.raises(IncompatibleStateError):
        WindowedRun(spark, query(Tumbling(1000), 0, value="seq"), folder)
