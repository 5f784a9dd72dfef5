from pathlib import Path
from types import SimpleNamespace

import pytest

from tideline.runtime.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tideline.runtime.session import fallback_settings, map_concurrently


def get_input_file_path(df):
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    path = new_scratch_path(spark, "anything")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="a", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def materialize_range(n_rows):
        materialized = materialize(spark.range(n_rows), "numbers")
        assert materialized.n_rows == n_rows
        return get_input_file_path(materialized.rows)

    unscoped_path = materialize_range(3)
    with scratch_scope(spark):
        scoped_paths = map_concurrently(spark, materialize_range, [0, 5])
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_fallback_settings_persist_until_last_overlapping_context_exits(spark):
    settings = {"tideline.test.unset": "fallback", "spark.sql.shuffle.partitions": "99"}
    first = fallback_settings(spark, settings)
    second = fallback_settings(spark, settings)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert [spark.conf.get(name) for name in settings] == ["fallback", "4"]
    assert [spark.conf.get(name, None) for name in settings] == [None, "4"]
