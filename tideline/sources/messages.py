"""Strict validation and deduplicated storage of raw JSON trip messages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import EVENT_TIME
from tideline.functions.times import LONG_MAX
from tideline.runtime.scratch import materialize, scratch_scope
from tideline.runtime.session import ship_package
from tideline.sinks.journal import Journal
from tideline.sinks.shards import (
    ShardedTable,
    shard_name,
    collect_shard_names,
    range_bucket,
)
from tideline.sources.oversized_json import extract_json_fields

MESSAGE_ID_COL = "message_id"
STATUS_COL = "status"
STATUS_OK = "ok"

# Target number of seen IDs per range shard, assuming ID density matches the first batch.
IDS_PER_SHARD = 4_000_000

_EVENTS_OUTPUT = "events"
_QUARANTINE_OUTPUT = "quarantine"

# Read fields as variants to preserve their JSON type: "17" is not 17, and 5.0 is not 5.
_PAYLOAD_SCHEMA = "array<struct<zone: variant, fare: variant, event_ms: variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JVM parser rejects numbers over 1,000 digits, deep nesting and very long field names.
_MAX_SAFE_PAYLOAD_LENGTH = 1000


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``status``, plus ``zone_key``, ``fare`` and ``event_ms`` where the status is ``ok``.

    A payload must be a single JSON object with a string ``zone``, a finite numeric ``fare`` and a
    64-bit integer ``event_ms``. Other fields are ignored, and duplicate keys use the last value.
    The status reports the first failure: ``malformed``, ``bad_time``, ``bad_zone`` or ``bad_fare``.
    """
    return _reparse_oversized_payloads(_parse_payloads(messages))


def _parse_payloads(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    # Spark's parser stops after the first value and ignores trailing content. To detect it, parse
    # the payload as the first element of a two-element array. The second is a sentinel derived
    # from the payload's hash, so text in the payload cannot spoof it.
    sentinel = F.xxhash64(payload_col)
    wrapped = F.concat(
        F.lit("["),
        payload_col,
        F.lit(',{"event_ms":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    parsed = F.col("_parsed")
    body = F.get(parsed, 0)
    is_well_formed = (F.size(parsed) == 2) & (
        F.get(parsed, 1)["event_ms"].try_cast("long") == sentinel
    )
    fare = body["fare"].try_cast("double")
    is_valid_fare = _has_variant_type(body["fare"], "BIGINT", "DECIMAL", "DOUBLE") & (
        F.abs(fare) < float("inf")
    )
    status = (
        F.when(_is_false_or_null(is_well_formed & body.isNotNull()), "malformed")
        .when(
            _is_false_or_null(_has_variant_type(body["event_ms"], "BIGINT")), "bad_time"
        )
        .when(_is_false_or_null(_has_variant_type(body["zone"], "STRING")), "bad_zone")
        .when(_is_false_or_null(is_valid_fare), "bad_fare")
        .otherwise(STATUS_OK)
    )
    event_cols = {
        "zone_key": body["zone"].try_cast("string"),
        "fare": fare,
        EVENT_TIME: body["event_ms"].try_cast("long"),
    }
    # Explode prevents the optimizer from inlining from_json into every expression that uses it.
    parsed_once = F.explode(
        F.array(F.from_json(wrapped, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    return (
        messages.withColumn("_parsed", parsed_once)
        .withColumn(STATUS_COL, status)
        .withColumns(
            {
                name: F.when(F.col(STATUS_COL) == STATUS_OK, value)
                for name, value in event_cols.items()
            }
        )
        .drop("_parsed")
    )


def _reparse_oversized_payloads(parsed_df: DataFrame) -> DataFrame:
    """Revalidate payloads that may have hit a parser limit, using only their required fields."""
    needs_reparse = (F.col(STATUS_COL) == "malformed") & (
        F.length("payload") > _MAX_SAFE_PAYLOAD_LENGTH
    )

    @F.arrow_udf("string")
    def prune_payloads(payloads: pa.Array) -> pa.Array:
        texts = payloads.fill_null("").to_pylist()
        return pa.array(
            [extract_json_fields(text, ("zone", "fare", EVENT_TIME)) for text in texts],
            pa.string(),
        )

    ship_package(parsed_df.sparkSession)
    reparsed_df = _parse_payloads(
        parsed_df.filter(needs_reparse).withColumn("_small", prune_payloads("payload")),
        "_small",
    )
    return parsed_df.filter(_is_false_or_null(needs_reparse)).unionByName(
        reparsed_df.drop("_small")
    )


class MessageStore:
    """Stores valid events and quarantined messages in one folder, deduplicated by ``message_id``.

    Seen IDs are tracked in a range-sharded table. A batch reads only the shards covering its own
    IDs, regardless of how many batches preceded it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder, {"holds": "trip messages"})
        self._seen = ShardedTable(spark, f"{folder}/seen", {"holds": "message ids"})

    def ingest(
        self, messages: DataFrame, batch_id: int | str | None = None
    ) -> DataFrame:
        """Store previously unseen messages and return the valid events among them.

        Rows sharing an ID must be exact duplicates. Idempotent per batch ID: a replay writes
        nothing and returns the batch's original result.
        """
        batch_id = f"load-{self._journal.size}" if batch_id is None else batch_id
        if not self._journal.has(batch_id):
            self._note_stored_ids()
            with scratch_scope(messages.sparkSession):
                self._journal.append(batch_id, self._sort_out(messages))
        return self._journal.output(_EVENTS_OUTPUT, batch_id)

    def events(self) -> DataFrame:
        return self._journal.output(_EVENTS_OUTPUT)

    def quarantine(self) -> DataFrame:
        """Return the raw rejected messages, with the rejection reason in ``status``."""
        return self._journal.output(_QUARANTINE_OUTPUT)

    def _sort_out(self, messages: DataFrame) -> dict[str, DataFrame]:
        is_valid = F.col(STATUS_COL) == STATUS_OK
        # Validate before deduplicating to avoid shuffling the payloads of valid messages.
        parsed_df = _parse_payloads(messages).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
        new_df = materialize(
            self._unseen(parsed_df.distinct(), messages), "messages"
        ).rows
        new_df = _reparse_oversized_payloads(new_df)
        return {
            _EVENTS_OUTPUT: new_df.filter(is_valid).drop("payload", STATUS_COL),
            _QUARANTINE_OUTPUT: new_df.filter(~is_valid).select(
                *messages.columns, STATUS_COL
            ),
        }

    def _unseen(self, parsed_df: DataFrame, messages: DataFrame) -> DataFrame:
        if not (width := self._seen.latest.get("width")):
            return parsed_df
        seen_ids = self._seen.rows(collect_shard_names(messages, _id_shard_name(width)))
        return parsed_df.join(seen_ids, MESSAGE_ID_COL, "anti")

    def _note_stored_ids(self) -> None:
        """Backfill the seen-ID table from missing committed batches, normally just the latest."""
        for commit_index in range(self._seen.size, self._journal.size):
            batch_id = self._journal.at(commit_index)["batch_id"]
            valid_df, invalid_df = (
                self._journal.output(name, batch_id)
                for name in (_EVENTS_OUTPUT, _QUARANTINE_OUTPUT)
            )
            ids = valid_df.select(MESSAGE_ID_COL).union(
                invalid_df.select(MESSAGE_ID_COL)
            )
            width = self._seen.latest.get("width") or _estimate_shard_width(ids)
            shard = _id_shard_name(width or 1)
            affected_shards = set()
            if commit_index:
                affected_shards = collect_shard_names(ids, shard)
                ids = ids.union(self._seen.rows(affected_shards))
            self._seen.replace(commit_index, affected_shards, ids, shard, width=width)


def _id_shard_name(width: int) -> Column:
    return shard_name(F.lit("ids"), range_bucket(MESSAGE_ID_COL, width))


def _estimate_shard_width(ids: DataFrame) -> int | None:
    n_ids, min_id, max_id = ids.agg(
        F.count("*"), F.min(MESSAGE_ID_COL), F.max(MESSAGE_ID_COL)
    ).first()
    return (
        min((max_id - min_id + 1) * IDS_PER_SHARD // n_ids, LONG_MAX) if n_ids else None
    )


def _has_variant_type(variant: Column, *types: str) -> Column:
    return F.substring_index(F.schema_of_variant(variant), "(", 1).isin(*types)


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))
