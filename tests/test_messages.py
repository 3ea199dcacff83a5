"""Tests for JSON messages and topics. The corrupted payloads are synthetic."""

import json
import random

from reelkin.functions.messages import decode_json, field_kinds
from reelkin.jobs.catalog import publish_messages
from reelkin.operators.messages import audit_fields, decode_messages
from reelkin.operators.records import cast_numeric
from reelkin.schema import MOVIE_COLUMNS
from reelkin.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.inputs import EDGE_CASE_MOVIES, START, make_catalog_rows, table
from tests.support import evaluate_column_function, make_df, rows


def is_json_object(payload: bytes) -> bool:
    try:
        return isinstance(json.loads(payload.decode()), dict)
    except ValueError:
        return False


def test_malformed_payload_detection_matches_stdlib_json(spark):
    rng = random.Random(3)
    valid_payload = '{"id": 12, "name": "a\\"é\\\\", "rating": NaN, "x": [-1.5e3, {"y": null}]}'.encode()
    fragments = [bytes([byte]) for byte in b"{}[]\",:\\ \n0-.e'\xff"] + [
        b"",
        b"NaN",
        b"true",
    ]
    payloads = {
        b"",
        b"{}",
        b"null",
        b'"text"',
        b"[{}]",
        b"{}{}",
        b"{},{}",
        b"{}]}",
        b"{1: 2}",
    }
    for _ in range(3000):
        offset = rng.randrange(len(valid_payload) + 1)
        payloads.add(
            valid_payload[:offset]
            + rng.choice(fragments)
            + valid_payload[offset + rng.randrange(3) :]
        )
        payloads.add(valid_payload[:offset])
    expected = {payload: is_json_object(payload) for payload in payloads} | {
        None: False
    }
    for parse in (decode_json, lambda col: decode_json(col, ["genre"]), field_kinds):
        parsed = evaluate_column_function(spark, parse, expected, "binary")
        assert {
            payload: value is not None for payload, value in parsed.items()
        } == expected


def test_unquoted_nan_decodes_to_null_and_quoted_nan_to_string(spark):
    texts = ["NaN", '"NaN"', "NaN:", ": NaN,", "", " 1.5 ", 'a"\\\n\t🌙', None]
    expected = {json.dumps({"name": text}).encode(): text for text in texts}
    expected |= {
        b'{"name": NaN}': None,
        b'{"Name": "x"}': None,
        b'{"n\\u0061me": "x"}': "x",
    }
    assert (
        evaluate_column_function(
            spark, lambda col: decode_json(col)["name"], expected, "binary"
        )
        == expected
    )


def test_numeric_fields_parse_from_json_numbers_or_strings(spark):
    ids = {"12.9": 12, '" 12.0 "': 12, "1.2e1": 12, f"{2**63 - 1}.0": 2**63 - 1}
    ids |= dict.fromkeys([str(2**63), '"1e1"', '"x"', "NaN", "true", "[1]"])
    ratings = {
        "3": 3.0,
        '" 3.5"': 3.5,
        "25e-1": 2.5,
        '"NaN"': None,
        "NaN": None,
        "1e999": None,
    }
    for field, values in (("id", ids), ("rating", ratings)):
        payloads = [f'{{"{field}": {value}}}'.encode() for value in values]
        decoded = evaluate_column_function(
            spark, decode_json, payloads, "binary"
        ).values()
        assert [message[field] for message in decoded] == list(values.values())


def test_audit_counts_each_field_by_value_type(spark):
    payloads = [
        b'{"id": 1, "name": NaN, "new": {}}',
        b'{"id": "1", "name": null}',
        b"{",
        None,
    ]
    messages = table(
        spark,
        "topic_messages",
        [(n, START, payload) for n, payload in enumerate(payloads)],
    )
    audit = audit_fields(messages)
    assert rows(audit.filter("kind != 'absent' OR field = 'genre'")) == [
        ("", "malformed", False, 2, 2, 3),
        ("genre", "absent", True, 2, 0, 1),
        ("id", "number", True, 1, 0, 0),
        ("id", "string", True, 1, 1, 1),
        ("name", "nan", True, 1, 0, 0),
        ("name", "null", True, 1, 1, 1),
        ("new", "other", False, 1, 0, 0),
    ]


def test_catalog_round_trips_through_topic(spark, tmp_path):
    catalog = table(spark, "movie_catalog", make_catalog_rows(EDGE_CASE_MOVIES))
    topic = FolderTopic(str(tmp_path / "topic"))
    assert publish_messages(catalog, topic) == len(EDGE_CASE_MOVIES)
    decoded_df = decode_messages(topic.read(spark))
    assert rows(decoded_df, *MOVIE_COLUMNS) == rows(
        cast_numeric(catalog), *MOVIE_COLUMNS
    )
    for (payload,) in rows(decoded_df, "payload"):
        assert b"\n" not in payload and tuple(json.loads(payload)) == MOVIE_COLUMNS


def test_later_sends_get_higher_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for payload in (b"first", b"second"):
        topic.send(make_df(spark, [(payload,)] * 3, "payload binary"))
    messages = dict(rows(topic.read(spark), "seq", "payload"))
    assert list(messages.values()) == [b"first"] * 3 + [b"second"] * 3


def test_kafka_records_get_unique_offsets_in_partition_order(spark):
    records = [(1, 0, START, b"b"), (0, 1, START, b"c"), (0, 0, START, b"a")]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages = dict(
        rows(from_kafka_records(make_df(spark, records, schema)), "seq", "payload")
    )
    assert list(messages.values()) == [b"a", b"b", b"c"]


def test_open_topic_selects_backend_by_uri_scheme():
    assert open_topic("kafka://a:9092,b:9092/movies") == KafkaTopic(
        "a:9092,b:9092", "movies"
    )
    assert open_topic("hdfs:///topics/movies") == FolderTopic("hdfs:///topics/movies")
