"""Tests for parsing JSON payloads with a declared schema. All payloads, even corrupt ones, are synthetic."""

import json
from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_row_counts, query_row_counts
from tests.restarts import delete_last_commit
from tests.tables import message, write_tables
from tests.test_exports import write_schema_file
from topicweave.operators.conform import SchemaMismatchError
from topicweave.plans.topics.ingest import structured_payload_ingest
from topicweave.sinks.tables import BatchTable

VALID_PAYLOAD = '{"action":"login","unit":7}'
UNITS = [
    "-0",
    "2147483647",
    "-2147483648",
    "2147483648",
    "9" * 30,
    "7.0",
    "7e0",
    '"7"',
    "07",
    "+7",
]
UNITS += [
    "null",
    "true",
    "NaN",
    "[7]",
    "7,",
    "7 /* note */",
    '"x","unit":8',
    '8,"unit":"x"',
]
ACTIONS = [
    '""',
    '" a\\n\\u00e9\\ud83d\\ude00 "',
    '"a\tb"',
    '"\\q"',
    "'a'",
    "7",
    "null",
    '{"a":1}',
]
EXTRA_FIELD_VALUES = [
    '{"a":[1,{"a":2,"a":3}]}',
    "1e999",
    "Infinity",
    "'a'",
    '"\\q"',
    "[1,]",
    "tru",
]
PAYLOAD_SUFFIXES = [
    " \r\n",
    "x",
    "}",
    "]",
    ",",
    ',"a":1',
    ", {}",
    VALID_PAYLOAD,
    "} x",
    "] x",
    "\x00",
    "\x0c",
]
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        "[]",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD[:12],
        f"\t {VALID_PAYLOAD}",
    ),
    *(
        f"x{VALID_PAYLOAD}",
        f"\N{BYTE ORDER MARK}{VALID_PAYLOAD}",
        VALID_PAYLOAD.upper(),
        VALID_PAYLOAD.replace('"unit"', "unit"),
    ),
    *(
        VALID_PAYLOAD.replace("unit", "\\u0075nit"),
        VALID_PAYLOAD.encode().replace(b"g", b"\xff"),
    ),
    '{"unit":1,"Action":"a","action":"b","corrupt":"c","object":2}',
    *(f'{{"action":"a","unit":{unit}}}' for unit in UNITS),
    *(f'{{"action":{action},"unit":1}}' for action in ACTIONS),
    *(f'{{"action":"a","unit":1,"extra":{extra}}}' for extra in EXTRA_FIELD_VALUES),
    *(VALID_PAYLOAD + suffix for suffix in PAYLOAD_SUFFIXES),
]


def reference_parse_payload(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    if payload is None:
        return "missing", None, None
    try:
        parsed = json.loads(payload.decode(), parse_constant=reject_constant)
        action, unit = parsed["action"], parsed["unit"]
    except (ValueError, KeyError, TypeError):
        return "invalid", None, None
    matches_schema = (
        type(action) is str and type(unit) is int and -(2**31) <= unit < 2**31
    )
    return ("ok", action, unit) if matches_schema else ("invalid", None, None)


def expected_rows(data_dir):
    query = "SELECT partition_id, msg_offset, msg_ts, msg_value FROM topic_log"
    messages = query_row_counts(f"{query} WHERE topic = 'audit'", data_dir)
    return Counter(
        (*metadata, *reference_parse_payload(payload))
        for *metadata, payload in messages.elements()
    )


@pytest.mark.parametrize("tables", ["medium_dir", "empty_dir"])
def test_parsed_sample_payloads_match_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parsed_df = structured_payload_ingest(spark, data_dir)
    assert parsed_df.dtypes[3:] == [
        ("verdict", "string"),
        ("action", "string"),
        ("unit", "int"),
    ]
    assert_same_rows(collect_row_counts(parsed_df), expected_rows(data_dir))


def test_edge_case_payloads_are_parsed_strictly_across_restarts(
    spark, data_dir, work_dir
):
    log = [message("audit", *entry) for entry in enumerate(PAYLOADS)]
    for batch in (log[::2], log[1::2]):
        write_tables(data_dir, {"topic_log": batch})
        parsed_df = structured_payload_ingest(spark, data_dir, work_dir=work_dir)
        delete_last_commit(work_dir)
    assert_same_rows(collect_row_counts(parsed_df), expected_rows(data_dir))

    quarantined_df = BatchTable(
        spark, f"{work_dir}/quarantined", "msg_value BINARY"
    ).read()
    assert collect_row_counts(quarantined_df) == Counter(
        row[4:5] for row in log if reference_parse_payload(row[4])[0] != "ok"
    )


def test_accepts_custom_topic_and_schema(spark, data_dir, tmp_path):
    payloads = [
        '{"on":true,"level":2}',
        '{"on":false,"level":null}',
        '{"on":true,"level":"2"}',
    ]
    write_tables(
        data_dir,
        {"topic_log": [message("own", *entry) for entry in enumerate(payloads)]},
    )
    schema_file = write_schema_file(tmp_path, on="boolean", level=["null", "double"])
    parsed_df = structured_payload_ingest(
        spark, data_dir, topic="own", schema_file=schema_file
    )
    expected = {
        ("ok", True, 2.0): 1,
        ("ok", False, None): 1,
        ("invalid", None, None): 1,
    }
    assert collect_row_counts(parsed_df.select("verdict", "on", "level")) == expected

    for fields in ({"blob": "bytes"}, {"verdict": "string"}):
        with pytest.raises(SchemaMismatchError):
            structured_payload_ingest(
                spark, data_dir, schema_file=write_schema_file(tmp_path, **fields)
            )
