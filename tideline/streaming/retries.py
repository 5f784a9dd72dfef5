"""Deduplicate retried events in a stream, no matter how late the retries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.columns import SEQ
from tideline.functions.times import long
from tideline.runtime.scratch import materialize, scratch_scope
from tideline.sinks.window_table import WindowTable
from tideline.streaming.start import start_foreach_batch


def start_deduplicated_upsert(
    stream: DataFrame, id_column: str, table: WindowTable, checkpoint: str
) -> StreamingQuery:
    """Upsert the first event for each id into ``table``, from a stream in ``seq`` order.

    Events with a null id are all kept and create no state. Retries may differ from the original,
    and ``dropDuplicates`` would keep an arbitrary one within a batch. The state store instead keeps
    the row with the smallest ``seq`` per id, which also pre-aggregates heavily retried ids before
    the shuffle. Ids never expire from state.
    """
    has_null_id = F.col(id_column).isNull()
    payload_cols = [name for name in stream.columns if name not in (id_column, SEQ)]
    first_arrivals = (
        stream.filter(~has_null_id)
        .groupBy(id_column)
        .agg(
            F.min(F.struct(SEQ, *payload_cols)).alias("_first"),
            F.max(SEQ).alias("_latest"),
        )
        .select(id_column, "_first.*", "_latest")
        .unionByName(stream.filter(has_null_id).withColumn("_latest", F.col(SEQ)))
    )

    @scratch_scope(stream.sparkSession)
    def upsert_new_events(updates: DataFrame, batch_id: int) -> None:
        # The state store requires every batch to be fully consumed exactly once, even on replay.
        updated_rows = materialize(updates, "first-arrivals").rows
        if table.log.has(batch_id):
            return
        committed_seq = long(table.log.latest.get("last_seq"))
        last_seq, is_out_of_order = updated_rows.agg(
            F.greatest(F.max("_latest"), committed_seq),
            F.min("_latest") <= committed_seq,
        ).first()
        if is_out_of_order:
            raise ValueError(
                f"every row needs a {SEQ} that follows those of earlier batches"
            )
        # A retry re-emits its id's first arrival, so filter out rows whose seq is already committed.
        new_events = updated_rows.filter(
            F.coalesce(F.col(SEQ) > committed_seq, F.lit(True))
        )
        table.upsert(new_events, batch_id, last_seq=last_seq)

    return start_foreach_batch(first_arrivals, upsert_new_events, checkpoint)
