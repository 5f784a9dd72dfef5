"""Replay a stored table as a file stream to backfill or test a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.ranges import RANGE, Ranges
from tideline.runtime.files import SharedPath

# Split a table into at least MIN_CHUNKS chunks, or more if they would exceed MAX_CHUNK_ROWS.
MIN_CHUNKS = 3
MAX_CHUNK_ROWS = 50_000_000

# Small row groups let many tasks read a chunk in parallel even when it has few files.
ROW_GROUP_BYTES = 4 * 2**20

_CHUNK = "landing"


def assign_chunks(
    rows: DataFrame, order_by: Sequence[Column | str], at_least: int = MIN_CHUNKS
) -> DataFrame:
    """Assign rows to similarly sized chunks in ascending order, numbered from 0 in ``RANGE``."""
    n_rows = rows.count()
    n_chunks = max(at_least, n_rows // MAX_CHUNK_ROWS + 1)
    return Ranges.sample(rows, order_by, (), n_chunks, n_rows).number(rows)


class FileStreamReplay:
    """Splits a table into chunks and publishes them one at a time to a file source folder.

    All chunks are staged in one parallel write. Each is a folder of any number of files, published
    by a single rename, so a micro-batch sees all of it or none. This requires a file system with
    atomic folder renames. A new ``FileStreamReplay`` on the same folder resumes with the remaining
    chunks.
    """

    def __init__(self, rows: DataFrame, chunk_id: Column, folder: str):
        """Partition ``rows`` by ``chunk_id``, a non-null integer expression; lower ids play first."""
        self._spark = rows.sparkSession
        self._staged = SharedPath(self._spark, folder) / "staged"
        self._inbox = (SharedPath(self._spark, folder) / "inbox").make_folder()
        chunked_rows = rows.withColumn(_CHUNK, chunk_id).drop(RANGE)
        self._schema = chunked_rows.drop(_CHUNK).schema
        if not self._staged.exists():
            temp_dir = SharedPath(self._spark, folder).draft()
            writer = chunked_rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
            writer.partitionBy(_CHUNK).parquet(temp_dir.path)
            if not temp_dir.names():
                self._blank_row().limit(0).write.parquet(
                    (temp_dir / f"{_CHUNK}=0").path
                )
            temp_dir.move_to(self._staged)

    @classmethod
    def in_order(
        cls,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        folder: str,
        n_landings: int = MIN_CHUNKS,
    ) -> FileStreamReplay:
        """Create a replay of similarly sized chunks in ascending order. Tied rows share a chunk."""
        return cls(assign_chunks(rows, order_by, n_landings), F.col(RANGE), folder)

    def stream(self) -> DataFrame:
        """Read the source folder as a stream with the table's schema."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._inbox.path)

    def pending(self, below: float = math.inf) -> list[str]:
        """List the unpublished chunks in order, optionally only those with ids less than ``below``."""
        names_by_id = {
            int(name.partition("=")[2]): name for name in self._staged.names()
        }
        return [
            names_by_id[chunk_id]
            for chunk_id in sorted(names_by_id)
            if chunk_id < below
        ]

    def land(self, n_landings: int = 1) -> None:
        """Publish the next ``n_landings`` chunks to the source folder."""
        for name in self.pending()[:n_landings]:
            (self._staged / name).move_to(self._inbox / name.replace("=", "-"))

    def land_row(self, name: str, **values: Column) -> None:
        """Publish one extra row, at most once per ``name``. Unspecified columns are null."""
        if not (self._inbox / name).exists():
            temp_dir = self._staged.draft()
            self._blank_row().withColumns(values).write.parquet(temp_dir.path)
            temp_dir.move_to(self._inbox / name)

    def play(self, query: StreamingQuery, n_landings: int | None = None) -> None:
        """Feed ``query`` the next ``n_landings`` chunks (all by default), one per micro-batch."""
        if self._inbox.names():
            query.processAllAvailable()
        for _ in self.pending()[:n_landings]:
            self.land()
            query.processAllAvailable()

    def play_and_stop(
        self, query: StreamingQuery, n_landings: int | None = None
    ) -> None:
        try:
            self.play(query, n_landings)
        finally:
            query.stop()

    def play_with_restart(
        self, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> None:
        """Replay half of the pending chunks, restart the query and replay the rest."""
        self.play_and_stop(start_query(self.stream()), (len(self.pending()) + 1) // 2)
        self.play_and_stop(start_query(self.stream()))

    def _blank_row(self) -> DataFrame:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        )
        return self._spark.range(1, numPartitions=1).select(*null_cols)
