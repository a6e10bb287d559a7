"""Tests for message encoding, decoding and publishing. The corrupt payloads and CSV lines are synthetic."""

import json
import random

import pytest

from marketlake.quality.feeds import profile_schema_drift
from marketlake.schemas import ENVELOPE, ITEM_MESSAGE
from marketlake.sources.csv_exports import CsvFiles
from marketlake.sources.parquet import ParquetTable
from marketlake.sources.topics import FolderTopic
from marketlake.streaming.messages import (
    parse_raw_fields,
    decode,
    decode_with_reason,
    encode,
)
from marketlake.streaming.publishing import publish_order_items, split_records
from tests.support import day, make_df, item, message, sorted_rows, sent_at

FIELDS = ("order_id", "quantity", "line_total", "is_campaign", "product_id")
NULL_ROW = (None,) * len(FIELDS)


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        ENVELOPE,
        [message(offset, payload, offset) for offset, payload in enumerate(payloads)],
    )


def decode_payloads(spark, payloads, fields=FIELDS) -> dict:
    return dict(
        zip(
            payloads,
            (
                row[1:]
                for row in sorted_rows(
                    decode(make_messages_df(spark, payloads), fields)
                )
            ),
            strict=True,
        )
    )


def test_decode_preserves_numeric_literal_in_string_field(spark):
    tokens = ["1e2", "12345678901234567890.123", "-1.50", "7"]
    payloads = [
        f'{{"x": "a\\"1", "line_total": 1e1, "product_id": {token}}}'.encode()
        for token in tokens
    ]
    assert list(
        decode_payloads(spark, payloads, ("line_total", "product_id")).values()
    ) == [(10.0, token) for token in tokens]


def test_decode_returns_nulls_unless_payload_is_single_json_object(spark):
    payloads = [
        None,
        b"",
        b"null",
        b'[{"order_id": 1}]',
        b'{"order_id": 1',
        b'{"order_id": 1,}',
        b"{'order_id': 1}",
        b'{"order_id": 1} trailing',
        b'{"order_id": 1}]',
        b'{"order_id": 1}, {"order_id": 2}',
        b'{"order_id": 1, "line_total": NaN}',
        b'{"order_id": 1, "product_id": "\xff"}',
        b'{"product_id": "P1", "order_id": "x", "quantity": tru}',
    ]
    assert decode_payloads(spark, payloads) == dict.fromkeys(payloads, NULL_ROW)


def test_decode_nulls_mistyped_field_and_preserves_other_fields(spark):
    expected = {
        b'{"order_id": "1", "quantity": 2}': (None, 2, None, None, None),
        b'{"order_id": 1.0, "quantity": 3000000000, "line_total": 4}': (
            None,
            None,
            4.0,
            None,
            None,
        ),
        b'{"line_total": "NaN", "is_campaign": 1, "product_id": ""}': (
            None,
            None,
            None,
            None,
            "",
        ),
        b'{"order_id": {"quantity": 5}, "is_campaign": true}': (
            None,
            None,
            None,
            True,
            None,
        ),
        b'{"is_campaign": "true", "product_id": [1, "a"]}': (
            None,
            None,
            None,
            None,
            '[1,"a"]',
        ),
        b' {"ORDER_ID": 1, "other": {"order_id": 2}, "product_id": 7}\n': (
            None,
            None,
            None,
            None,
            "7",
        ),
    }
    assert decode_payloads(spark, expected) == expected


def test_decode_matches_json_loads_on_random_objects_with_duplicate_keys(spark):
    rng = random.Random(3)
    numbers = ["1", "-7", "2.5", "1e2", "9223372036854775808"]
    values = [*numbers, "true", "null", '"1"', '"a\\"b:"', '""', '{"a":1,"a":2}', "[]"]
    names = [*FIELDS[:4], "other"]
    member_lists = [
        [
            f'"{rng.choice(names)}": {rng.choice(values)}'
            for _ in range(rng.randint(0, 7))
        ]
        for _ in range(2000)
    ]
    payloads = list(
        {("{" + ", ".join(members) + "}").encode() for members in member_lists}
    )

    def decode_with_stdlib(payload: bytes) -> tuple:
        order_id, quantity, line_total, is_campaign = (
            json.loads(payload).get(name) for name in FIELDS[:4]
        )
        return (
            order_id if type(order_id) is int and order_id < 2**63 else None,
            quantity if type(quantity) is int and quantity < 2**31 else None,
            float(line_total) if type(line_total) in (int, float) else None,
            is_campaign if type(is_campaign) is bool else None,
        )

    assert decode_payloads(spark, payloads, FIELDS[:4]) == {
        payload: decode_with_stdlib(payload) for payload in payloads
    }


def test_decode_requires_iso_order_date_and_keeps_delivery_dates_as_strings(spark):
    date_strings = ("2025-03-01", "2025-3-1")
    payloads = [
        json.dumps({"order_date": text, "estimated_delivery_end": text}).encode()
        for text in date_strings
    ]
    decoded = decode_payloads(spark, payloads, ("order_date", "estimated_delivery_end"))
    assert list(decoded.values()) == [
        (day("2025-03-01"), "2025-03-01"),
        (None, "2025-3-1"),
    ]


def test_invalid_message_gets_first_matching_rejection_reason(spark):
    cases = [
        (item(1, extra="fine", order_date=""), None),
        (None, "empty"),
        (b"", "empty"),
        (b" ", "not_json_object"),
        (item(0, quantity="two", order_date="soon"), "mistyped_field"),
        (item(0, order_date="soon"), "missing_id"),
        (item(1, order_id=None), "missing_id"),
        (item(1, order_date=20250301), "bad_date"),
        (b'{"order_id": "x", "order_id": 1, "order_item_id": 1}', None),
    ]
    decoded_df = decode_with_reason(
        make_messages_df(spark, [payload for payload, _ in cases])
    )
    assert sorted_rows(decoded_df.select("msg_offset", "reason")) == list(
        enumerate(reason for _, reason in cases)
    )


def test_encode_decode_round_trip(spark):
    items = [
        item(1, product_id='a"\\\nゾ🎁', line_total=0.1 + 0.2),
        item(2**62, quantity=None, is_campaign=True),
    ]
    original_df = make_df(spark, ITEM_MESSAGE, items)
    assert sorted_rows(parse_raw_fields(encode(original_df))) == sorted_rows(
        original_df
    )


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    payloads = [
        b'{"quantity": 1, "quantity": "1", "x": {"deep": 1}}',
        b'{"quantity": "s", "x": null, "": []}',
        b"[1]",
    ]
    assert sorted_rows(profile_schema_drift(make_messages_df(spark, payloads))) == [
        ("", "array", 1, sent_at(1), sent_at(1), False),
        ("quantity", "string", 2, sent_at(0), sent_at(1), True),
        ("x", "null", 1, sent_at(1), sent_at(1), False),
        ("x", "object", 1, sent_at(0), sent_at(0), False),
    ]


def test_publishing_fills_defaults_and_keeps_rejected_lines_unchanged(spark, tmp_path):
    well_formed = ['1,2, P1 , 3 ,2.5e1,,,,,,,,,"Done, really",2\r', ",,", "", "\r"]
    malformed = ["1,2,P1,x\r", "1,2,P1,3000000000", '1,2,P1,1,"1,299.00"', "1,2,P1, "]
    lines_df = make_df(
        spark, {"line_text": "string"}, [(line,) for line in well_formed + malformed]
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    rejects_table = ParquetTable(f"{tmp_path}/rejects")

    publish_order_items(lines_df, topic, rejects_table)

    bodies = sorted(
        (json.loads(row.payload) for row in topic.read(spark).collect()),
        key=lambda body: body["order_id"],
    )
    assert [list(body) for body in bodies] == [list(ITEM_MESSAGE)] * 2
    assert not any(bodies[0].values())
    assert None not in bodies[0].values()
    assert {name: value for name, value in bodies[1].items() if value} == {
        "order_item_id": 1,
        "order_id": 2,
        "product_id": " P1 ",
        "quantity": 3,
        "unit_price": 25.0,
        "item_status": "Done, really",
        "is_campaign": True,
    }
    assert sorted_rows(rejects_table.read(spark)) == sorted(
        (line,) for line in malformed
    )


def test_missing_ids_stay_null_when_default_ids_is_disabled(spark):
    items_df, _ = split_records(
        make_df(spark, {"line_text": "string"}, [(",5,",)]), default_ids=False
    )
    assert sorted_rows(items_df.select("order_item_id", "order_id", "quantity")) == [
        (None, 5, 0)
    ]


def test_csv_files_map_columns_by_header_and_reject_mismatched_headers(spark, tmp_path):
    files = CsvFiles(str(tmp_path))
    (tmp_path / "a.csv").write_text(
        '"quantity",note,order_id\r\n3,fragile,7\r\n', encoding="utf-8-sig"
    )
    items_df, rejected_df = split_records(files.lines(spark), files.header(spark))
    assert sorted_rows(
        items_df.select("order_id", "quantity", "line_total", "product_id")
    ) == [(7, 3, 0.0, "")]
    assert rejected_df.isEmpty()

    (tmp_path / "b.csv").write_text("order_id,note,quantity\n7,,3\n")
    with pytest.raises(ValueError, match="header of the other files"):
        files.lines(spark)
