"""A many-to-many join of postings that splits large buckets into tiles to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.steps import skew_aware_left_join, store
from tideline.runtime.scratch import MaterializedTable

# Approximate number of postings per tile from each side of the join.
TILE_POSTINGS = 1024

_TILE_COLUMNS = ["key", "row", "column"]


def with_other_prefix(rows: DataFrame, *excluded_columns: str) -> DataFrame:
    """Prefix all columns but ``excluded_columns`` with ``other_``, for the right side of a pair."""
    return rows.toDF(
        *(
            name if name in excluded_columns else f"other_{name}"
            for name in rows.columns
        )
    )


def bucket_sizes(
    probes: DataFrame, member_count_column: str | None = None
) -> DataFrame:
    """Materialize ``key``, ``n_probes`` and the member count ``n`` for each probed bucket.

    ``n`` is read from ``member_count_column`` if given; otherwise the probes count as the members.
    """
    n_members = F.max(member_count_column) if member_count_column else F.count("*")
    sizes = probes.groupBy("key").agg(
        F.count("*").alias("n_probes"), n_members.alias("n")
    )
    return store(sizes, "bucket-sizes").rows


def tiled_bucket_join(
    probes: DataFrame,
    members: MaterializedTable,
    sizes: DataFrame,
    doc_attributes: DataFrame,
) -> DataFrame:
    """Join each probe to every member of its bucket, tiled by ``key``, ``row`` and ``column``.

    Probes are a subset of the members, and ``sizes`` comes from :func:`bucket_sizes`. Both sides
    are enriched with ``doc_attributes``, so a filter on the result is pushed down into the join.
    """
    grids = sizes.select(
        "key",
        "n",
        F.ceil(F.col("n_probes") / TILE_POSTINGS).alias("n_rows"),
        F.ceil(F.col("n") / TILE_POSTINGS).alias("n_columns"),
    )

    def assign_tiles(
        postings: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            skew_aware_left_join(postings, members.n_rows, grids, "key")
            .dropna(subset="n_rows")
            .join(doc_attributes, "doc_id")
            .withColumn(
                hashed_axis, F.pmod(F.hash("doc_id"), F.col(f"n_{hashed_axis}s"))
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)),
            )
            .drop("n_rows", "n_columns")
        )

    tiled_members = with_other_prefix(
        assign_tiles(members.rows, "column", "row"), *_TILE_COLUMNS
    )
    return assign_tiles(probes, "row", "column").join(tiled_members, _TILE_COLUMNS)
