"""Globally sorted exports, written and assigned row numbers in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.ranges import range_count
from tideline.operators.running import Frame


def export_ordered(
    df: DataFrame, order_by: Sequence[str], path: str, n_rows: int | None = None
) -> DataFrame:
    """Write Parquet files whose rows are globally sorted ascending when read in file name order.

    Strings sort by their UTF-8 bytes and nulls come first. Returns the written rows with a
    1-based ``row_no`` derived from each row's position in the files.
    """
    n_files = range_count(df, df.count() if n_rows is None else n_rows)
    sorted_df = df.repartitionByRange(n_files, *order_by).sortWithinPartitions(
        *order_by
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)

    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    indexed_df = written_df.select("*", "_metadata.file_name", "_metadata.row_index")
    # The unpartitioned window is safe: one row per file, and range_count caps the file count.
    file_counts_df = indexed_df.groupBy("file_name").agg(F.count("*").alias("_size"))
    preceding_files = Window.orderBy("file_name").rowsBetween(*Frame.BEFORE.value)
    offsets_df = file_counts_df.withColumn(
        "_offset", F.zeroifnull(F.sum("_size").over(preceding_files))
    )
    row_no = (F.col("_offset") + F.col("row_index") + 1).alias("row_no")
    return indexed_df.join(F.broadcast(offsets_df), "file_name").select(
        *df.columns, row_no
    )
