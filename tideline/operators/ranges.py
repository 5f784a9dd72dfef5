"""Deterministic partitioning of a table into ordered ranges of similar size.

Unlike ``repartitionByRange``, the boundaries are computed once and the range ID is a pure function
of the row. It is therefore stable across separate scans of a table and across task retries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.times import as_column

RANGE = "_range"
_POSITION = "_position"

# The minimum range size that justifies a task, and the size above which a range is split.
MIN_RANGE_ROWS = 5_000
TARGET_RANGE_ROWS = 2_000_000

# These limit all data collected in one place: the sample, the boundaries and per-range totals.
MAX_RANGES = 32_768
SAMPLE_ROWS_PER_RANGE = 256
MAX_SAMPLE_ROWS = 1_000_000


def range_count(rows: DataFrame, n_rows: int) -> int:
    """Return a range count that uses all cores and keeps tasks small, while avoiding tiny ranges."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    target_count = max(cores, math.ceil(n_rows / TARGET_RANGE_ROWS))
    return max(1, min(target_count, n_rows // MIN_RANGE_ROWS, MAX_RANGES))


@dataclass(frozen=True, eq=False)
class Ranges:
    """Range boundaries for a table ordered by key hash, then by ``order_by``.

    Most keys fall within one range. A boundary splits at most one key, and a skewed key with a
    third of the rows is spread over a third of the ranges.
    """

    keys: Sequence[str]
    order_by: Sequence[Column | str]
    cuts: Sequence[dict] = ()

    @classmethod
    def at(cls, column: str, starts: Sequence[int]) -> Ranges:
        """Create a partitioner on one column from ascending lower bounds."""
        return cls((), [column], [{"o0": start} for start in starts])

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        keys: Sequence[str] = (),
        n_ranges: int | None = None,
        n_rows: int | None = None,
    ) -> Ranges:
        """Choose boundaries from a sample. The sample affects only the balance of the ranges."""
        n_rows = rows.count() if n_rows is None else n_rows
        n_ranges = min(n_ranges or range_count(rows, n_rows), MAX_RANGES)
        single_range = cls(keys, order_by)
        if n_ranges == 1 or n_rows == 0:
            return single_range
        fraction = (
            min(n_ranges * SAMPLE_ROWS_PER_RANGE, MAX_SAMPLE_ROWS, n_rows) / n_rows
        )
        samples = F.col("drawn")
        boundaries = F.transform(
            F.sequence(F.lit(1), F.lit(n_ranges - 1)),
            lambda i: F.get(samples, (i / n_ranges * F.size(samples)).cast("int")),
        )
        (boundaries_json,) = (
            rows.select(single_range._position().alias(_POSITION))
            .sample(fraction, seed=0)
            .agg(F.sort_array(F.collect_list(_POSITION)).alias("drawn"))
            .select(F.to_json(F.array_compact(boundaries)))
            .first()
        )
        return cls(keys, order_by, json.loads(boundaries_json))

    def number(self, rows: DataFrame) -> DataFrame:
        """Add the zero-based range ID using a binary search unrolled into projections."""
        position_type = rows.select(self._position()).dtypes[0][1]
        rows = rows.withColumns(
            {_POSITION: self._position().cast(position_type), RANGE: F.lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            # The bits computed so far select the boundary that determines the next bit.
            pivots_json = json.dumps(self.cuts[2**bit - 1 :: 2 * 2**bit])
            pivots = F.from_json(F.lit(pivots_json), f"array<{position_type}>")
            in_upper_half = F.get(pivots, F.col(RANGE)) <= F.col(_POSITION)
            rows = rows.withColumn(
                RANGE, F.col(RANGE) * 2 + F.when(in_upper_half, 1).otherwise(0)
            )
        return rows.drop(_POSITION)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by range ID, with one partition per range."""
        return rows.repartitionById(len(self.cuts) + 1, RANGE)

    def is_split(self) -> Column:
        """Return whether a range boundary falls within the row's key."""
        if not self.keys or not self.cuts:
            return F.lit(bool(self.cuts))
        return F.xxhash64(*self.keys).isin(
            sorted({boundary["key"] for boundary in self.cuts})
        )

    def _position(self) -> Column:
        hash_cols = [F.xxhash64(*self.keys).alias("key")] if self.keys else []
        order_cols = [
            as_column(column).alias(f"o{i}") for i, column in enumerate(self.order_by)
        ]
        return F.struct(*hash_cols, *order_cols)
