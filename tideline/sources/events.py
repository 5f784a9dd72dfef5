"""Taking any timestamped table or stream as events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tideline.columns import SEQ, EVENT_TIME
from tideline.functions.times import wall_clock_to_millis

_KEY_TYPES = (StringType, IntegralType, DecimalType, BooleanType, DateType, BinaryType)
_TIME_TYPES = (TimestampType, TimestampNTZType, IntegralType)


def to_events(
    table: DataFrame, keys: Sequence[str], value: str, time: str, seq: str | None = None
) -> DataFrame:
    """Check the named columns and add ``event_ms`` and, if one is named, ``seq``.

    The time column may hold timestamps, which are floored to milliseconds and read as UTC if they
    have no zone, or Unix milliseconds. A missing or wrongly typed column raises ``ValueError``
    before anything runs.
    """
    for key in keys:
        _validate_column_type(table, key, "key", _KEY_TYPES)
    _validate_column_type(table, value, "value", (NumericType,))
    _validate_column_type(table, time, "time", _TIME_TYPES)
    columns = {EVENT_TIME: _to_millis(table, time)}
    if seq is not None:
        _validate_column_type(table, seq, "arrival order", (IntegralType,))
        columns[SEQ] = F.col(seq).cast("long")
    return table.withColumns(columns)


def _to_millis(table: DataFrame, time: str) -> Column:
    kind = table.schema[time].dataType
    if isinstance(kind, TimestampNTZType):
        return wall_clock_to_millis(time)
    return (
        F.unix_millis(time)
        if isinstance(kind, TimestampType)
        else F.col(time).cast("long")
    )


def _validate_column_type(
    table: DataFrame, name: str, role: str, allowed: tuple[type, ...]
) -> None:
    if name not in table.columns:
        raise ValueError(f"the {role} column {name!r} is not among {table.columns}")
    kind = table.schema[name].dataType
    if not isinstance(kind, allowed):
        raise ValueError(
            f"the {role} column {name!r} cannot be of type {kind.simpleString()}"
        )
