from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.brute_force import create_shuffled_df
from tests.comparing import assert_rows
from tideline import Disorder, Load, to_events
from tideline.sources.messages import MessageStore, validate_messages
from tideline.sources.tables import SCHEMAS

# Synthetic test payloads, most of them intentionally invalid.
VALID_PAYLOAD = '{"zone":"a","fare":1.5,"event_ms":5}'
OVERSIZED_FIELDS = [
    '"x":' + "7" * 1200,
    '"x":' + '[{"zone":' * 600 + "0" + "}]" * 600,
    '"' + "n" * 60_000 + '":0',
]
ACCEPTED_PAYLOADS = {
    VALID_PAYLOAD: ("a", 1.5, 5),
    ' {\n"event_ms" : -7,\t"fare": 2, "zone": "" }\r\n': ("", 2.0, -7),
    '{"z\\u006fne":" \\u00e9\\"\\ud83d\\ude95","fare":-1E2,"event_ms":0}': (
        ' é"🚕',
        -100.0,
        0,
    ),
    '{"zone":"17","fare":1e-999,"event_ms":9223372036854775807}': (
        "17",
        0.0,
        2**63 - 1,
    ),
    '{"zone":1,"zone":"b","fare":"x","fare":3,"event_ms":1.5,"event_ms":2}': (
        "b",
        3.0,
        2,
    ),
    '{"app":{"zone":1,"zone":2},"zone":"c","fare":1'
    + "0" * 50
    + ',"event_ms":1}': ("c", 1e50, 1),
    **{f"{{{field},{VALID_PAYLOAD[1:]}": ("a", 1.5, 5) for field in OVERSIZED_FIELDS},
    VALID_PAYLOAD.replace("1.5", "1.5" + "0" * 1200): ("a", 1.5, 5),
}
REJECTED_PAYLOADS = {
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            "[]",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
        ),
        VALID_PAYLOAD.replace('"', "'"),
        *(
            f"{{{OVERSIZED_FIELDS[0]}{suffix}"
            for suffix in (",}", "]", "}}", ',"a"}', ',"a":[1,]}', "")
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                " x",
                "]",
                ",",
                VALID_PAYLOAD,
                "," + VALID_PAYLOAD,
                ',{"event_ms":1}]',
            )
        ),
        *(
            VALID_PAYLOAD.replace("1.5", bad)
            for bad in ("NaN", "Infinity", "01", "1.", "+1", "1,")
        ),
        *(VALID_PAYLOAD.replace('"a"', bad) for bad in ('"\\q"', '"a\tb"')),
    ],
    "bad_time": [
        "{}",
        VALID_PAYLOAD.upper(),
        *(
            VALID_PAYLOAD.replace(":5", f":{bad}")
            for bad in ("5.0", "5e0", 2**63, "7" * 1200)
        ),
        *(
            VALID_PAYLOAD.replace(":5", f":{bad}")
            for bad in ("null", '"5"', "true", "[5]")
        ),
    ],
    "bad_zone": [
        '{"app":{"zone":"a"},"fare":"x","event_ms":5}',
        *(
            VALID_PAYLOAD.replace('"a"', bad)
            for bad in ("17", "null", '["a"]', '"a","zone":null')
        ),
    ],
    "bad_fare": [
        '{"zone":"a","event_ms":5}',
        *(
            VALID_PAYLOAD.replace("1.5", bad)
            for bad in ('"1.5"', "null", "-1e999", "true", '{"a":1,"a":2}')
        ),
    ],
}


def messages(spark, *rows):
    message_rows = [(message_id, 0, payload) for message_id, payload in rows]
    return create_shuffled_df(spark, message_rows, SCHEMAS["trip_messages"])


def test_validates_payloads_against_strict_json_and_event_schema(spark):
    expected = [
        (payload, "ok", *values) for payload, values in ACCEPTED_PAYLOADS.items()
    ]
    expected += [
        (p, status, None, None, None)
        for status, payloads in REJECTED_PAYLOADS.items()
        for p in payloads
    ]
    validated_df = validate_messages(
        messages(spark, *enumerate(row[0] for row in expected))
    )
    assert_rows(validated_df.drop("message_id", "arrival_ms"), expected)


def test_ingest_deduplicates_redelivered_messages(spark, folder):
    first_batch_df = messages(
        spark, (1, VALID_PAYLOAD), (1, VALID_PAYLOAD), (2, "{}"), (2, "{}")
    )
    assert MessageStore(spark, folder).ingest(first_batch_df).count() == 1
    assert MessageStore(spark, folder).ingest(first_batch_df).count() == 0
    assert MessageStore(spark, folder).ingest(messages(spark)).count() == 0
    store = MessageStore(spark, folder)
    for _ in range(2):
        assert (
            store.ingest(
                messages(spark, (0, VALID_PAYLOAD), (1, VALID_PAYLOAD), (2, "{}")),
                "later",
            ).count()
            == 1
        )
    assert_rows(store.events().select("message_id"), [(0,), (1,)])
    assert_rows(store.quarantine(), [(2, 0, "{}", "bad_time")])


def test_ingest_prunes_shards_by_message_id(spark, folder, monkeypatch):
    monkeypatch.setattr("tideline.sources.messages.IDS_PER_SHARD", 100)
    store = MessageStore(spark, folder)
    for message_id in 1, 2, 3, 101, 4:
        store.ingest(messages(spark, (message_id, VALID_PAYLOAD)))
    shard_files = sorted(Path(folder).glob("seen/rows/*/*.parquet"))
    assert len(shard_files) == 2
    for file in [
        shard_files[1],
        *Path(folder).glob("commits/0000000[0-3]/*/*.parquet"),
    ]:
        file.write_text("corrupted on purpose, so that opening it fails")
    new_events_df = store.ingest(
        messages(spark, (1, VALID_PAYLOAD), (4, VALID_PAYLOAD), (5, VALID_PAYLOAD))
    )
    assert_rows(new_events_df.select("message_id"), [(5,)])


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP_NTZ '1969-12-31 23:59:59.998500'",
        "TIMESTAMP '1969-12-31 23:59:59.998500Z'",
        "-2",
    ],
)
def test_timestamps_are_floored_to_utc_milliseconds(spark, time):
    df = spark.sql(
        f"SELECT 'k' AS kind, 1 AS amount, {time} AS at, 9 AS position, 0 AS other"
    )
    events_df = to_events(df, ["kind"], "amount", "at", "position")
    assert events_df.columns == [*df.columns, "event_ms", "seq"]
    assert_rows(
        events_df.select("kind", "amount", "event_ms", "seq"), [("k", 1, -2, 9)]
    )


@pytest.mark.parametrize(
    "columns",
    [
        (["gone"], "amount", "at"),
        (["kind"], "kind", "at"),
        (["kind"], "amount", "kind"),
        (["amount"], "at", "at"),
    ],
)
def test_missing_or_mistyped_columns_are_rejected(spark, columns):
    with pytest.raises(ValueError):
        to_events(spark.sql("SELECT 'k' AS kind, 1.5D AS amount, 3L AS at"), *columns)


@pytest.mark.parametrize(
    ("rate", "offsets"), [(3000, [0, 0, 0, 1]), (400, [0, 2, 5, 7]), (0, [0, 1, 2, 3])]
)
def test_generated_events_are_evenly_spaced(spark, rate, offsets):
    events_df = Load(-5, rate, zones=["only"]).table(spark, 4).drop("fare")
    assert_rows(
        events_df, [(seq, "only", offset - 5) for seq, offset in enumerate(offsets)]
    )


def test_random_values_depend_on_seed_not_partitioning(spark):
    events_df = Load(0).table(spark, 500)
    assert_rows(
        Disorder().apply(events_df.repartition(7)),
        Disorder().apply(events_df).collect(),
    )
    assert Load(0, seed=1).table(spark, 500).intersect(events_df).count() == 0


@pytest.mark.parametrize(
    ("disorder", "shifts"),
    [
        (Disorder(0, 0, 0), {False: (1.0, 0, 0)}),
        (Disorder(1, 0, 5), {False: (1.0, -5, 5)}),
        (Disorder(1, 300, 5), {True: (1.0, -300, -1)}),
        (Disorder(0.25, 100, 5), {True: (0.25, -100, -1), False: (0.75, -5, 5)}),
    ],
)
def test_each_event_is_either_delayed_or_jittered(spark, disorder, shifts):
    shift = F.col("event_ms") - F.col("seq")
    disordered_df = disorder.apply(Load(0).table(spark, 20_000))
    rows = (
        disordered_df.groupBy("delayed")
        .agg(F.count("*") / 20_000, F.min(shift), F.max(shift))
        .collect()
    )
    assert {row[0]: pytest.approx(row[1:], abs=0.02) for row in rows} == shifts
