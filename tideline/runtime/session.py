"""Utilities for creating a Spark session and running jobs on it."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tideline.runtime.files import SharedPath
from tideline.runtime.scratch import get_application_folder, is_local

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_JOBS = 8

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window state rows are narrow and compress well, so even a 1 MB partition is costly to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording a Python call site for every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental runs execute the same plans for every batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "tideline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default settings. Results never depend on them."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Submit independent Spark actions concurrently so they share cluster resources."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the user has not set explicitly.

    Overrides are reference-counted, so contexts in other threads can run concurrently. When they
    overlap, a setting keeps the value from the first context until the last one exits.
    """
    with _settings_lock:
        for key in settings:
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, settings[key])
                _conf_override_counts[spark, key] = 0
        overrides = [
            (spark, key) for key in settings if (spark, key) in _conf_override_counts
        ]
        _conf_override_counts.update(overrides)
    try:
        yield
    finally:
        with _settings_lock:
            _conf_override_counts.subtract(overrides)
            for _, key in overrides:
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = SharedPath(spark, get_application_folder(spark))
        archive_name = f"{package_dir.name}-{sc.applicationId}.zip"
        sc.addPyFile(folder.publish(archive_name, buffer.getvalue()).path)
        _shipped_app_ids.add(sc.applicationId)
