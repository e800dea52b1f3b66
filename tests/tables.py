"""Helpers for building small input tables. All names and corrupted payloads are synthetic."""

import itertools
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_RANGE_COLUMNS = {
    "topic": pa.string(),
    "partition_id": pa.int64(),
    "from_offset": pa.int64(),
    "until_offset": pa.int64(),
}
COLUMNS = {
    "topic_log": {
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "msg_ts": _UTC_TIMESTAMP,
        "ts_type": pa.int32(),
    },
    "offset_ranges": _RANGE_COLUMNS,
    "consumer_batches": {
        "consumer_group": pa.string(),
        "batch_ts": _UTC_TIMESTAMP,
        **_RANGE_COLUMNS,
    },
    "persons": {
        "id": pa.string(),
        "name_person": pa.string(),
        "age": pa.int32(),
        "version_number": pa.int32(),
    },
    "salaries": {"payee_name": pa.string(), "amount": pa.int32()},
    "owners": {
        "owner_name": pa.string(),
        "age": pa.int32(),
        "order_version": pa.int32(),
        "order_id": pa.string(),
    },
    "vehicles": {
        "vehicle_name": pa.string(),
        "car_version": pa.int32(),
        "order_id": pa.string(),
    },
}

# Spellings that differ from a person's name only in case, whitespace or Unicode normalisation form.
NAME_VARIANTS = {
    "Ann": "ann",
    "ann\N{NO-BREAK SPACE}lee": "ANN \tlee",
    "Zoe\N{COMBINING DIAERESIS}": "Zoë",
    "ΟΔΟΣ": "οδος",
    "İz": "i\N{COMBINING DOT ABOVE}z",
}
# The UTF-16 sort order of these two characters is the reverse of their code point order.
HIGH_CODE_POINT_CHARS = ["\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "\t\r\n",
        "null",
        "o'hara <id>",
        "two\nlines",
        "x" * 5000,
        " ann ",
    ),
    *(
        *NAME_VARIANTS,
        *NAME_VARIANTS.values(),
        *HIGH_CODE_POINT_CHARS,
        "\N{REPLACEMENT CHARACTER}",
    ),
]
# Synthetic byte sequences that are deliberately invalid UTF-8.
MALFORMED_UTF8 = [
    b"\xff",
    b"\xfe",
    b"ann\xc3",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98!",
]

# Start offsets chosen so that partitions cross multiples of 1,024, 65,536, 2^31 and 2^32.
_PARTITION_START_OFFSETS = {
    ("test", 0): 0,
    ("test", 1): 65_400,
    ("example", 0): 2**31 - 90,
    ("example", 1): 3,
    ("example", 2): 2**32 - 200,
    ("notes", 0): 1000,
    ("Test", 0): 0,
    ("test.retry", 7): 64,
    ("007", 0): 5,
}
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_file_numbers = itertools.count()


def message(topic, offset, value, timestamp=NOON, partition_id=0, key=None):
    """Return a `topic_log` row."""
    payload = value.encode() if isinstance(value, str) else value
    return (topic, partition_id, offset, key, payload, timestamp, 0)


def write_tables(data_dir, tables) -> str:
    """Append a Parquet file to each table in `tables`, creating any other missing table empty."""
    for name, columns in COLUMNS.items():
        path = Path(data_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = [
                dict(zip(columns, row, strict=True)) for row in tables.get(name, [])
            ]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            file_number = next(_file_numbers)
            pq.write_table(table, path / f"part-{file_number}.parquet")
            # The streaming file source orders files by modification time, so each must be unique.
            os.utime(
                path / f"part-{file_number}.parquet",
                (NOON.timestamp() + file_number,) * 2,
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return shuffled rows for every table, with nulls, duplicates, hot keys and extreme values."""
    rng = random.Random(seed)
    log = _generate_edge_case_log(rng)
    ages = [None, 0, 1, 2, 3, -4, _INT_MAX]
    versions = [None, 0, 1, 2, _INT_MIN, _INT_MAX]
    order_ids = [None, "", "null", "7", "07", "7 ", "a", "A", "hot", "hot", "hot"]
    consumer_groups = ["joiner", "archiver", "tailer"]
    tables = {
        "topic_log": log,
        "offset_ranges": _generate_edge_case_ranges(rng, log, 130),
        "consumer_batches": [
            (
                rng.choice(consumer_groups),
                NOON + timedelta(days=rng.choice([0, 1, 2, 40_000])),
                *offset_range,
            )
            for offset_range in _generate_edge_case_ranges(rng, log, 260)
        ],
        "persons": _generate_edge_case_persons(rng, ages),
        "salaries": [
            (
                rng.choice([*EDGE_CASE_NAMES, *["link 3"] * 30]),
                rng.choice([0, -5, 7, _INT_MAX]),
            )
            for _ in range(700)
        ],
        "owners": [
            (
                rng.choice(EDGE_CASE_NAMES[:7]),
                rng.choice(ages),
                rng.choice(versions),
                order_id,
            )
            for order_id in rng.choices([*order_ids, "no vehicle"], k=300)
        ],
        "vehicles": [
            (
                rng.choice([*EDGE_CASE_NAMES, None, None, None]),
                rng.choice(versions),
                order_id,
            )
            for order_id in rng.choices([*order_ids, "no owner"], k=110)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_edge_case_log(rng):
    rare_names = [*EDGE_CASE_NAMES, *MALFORMED_UTF8, *(f"name {i}" for i in range(150))]
    hot_names = {"test": "hot person", "example": "hot payee"}
    time_steps = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(minutes=20),
        timedelta(hours=1),
    ]
    delays = [timedelta(0)] * 20 + [timedelta(hours=hours) for hours in (-3, 1, 4, 48)]
    log = []
    for (topic, partition_id), offset in _PARTITION_START_OFFSETS.items():
        current_ts = NOON
        for _ in range(280 if topic in hot_names else 40):
            current_ts += rng.choice(time_steps)
            names = (
                [hot_names.get(topic)]
                if rng.random() < 0.5
                else [*rare_names, *hot_names.values()]
            )
            key = rng.choice([None, b"", b"\xff", b"\xfe", b"k1", b"k2"])
            message_args = (
                rng.choice(names),
                current_ts - rng.choice(delays),
                partition_id,
                key,
            )
            for _ in range(rng.choice([1] * 15 + [3])):
                log.append(message(topic, offset, *message_args))
                offset += rng.choice([1] * 25 + [2, 3, 40])
        log.append(
            message(topic, offset + 10**11, "far away", current_ts, partition_id)
        )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    log += [
        message("notes", offset, "burst", partition_id=offset % 2 + 1)
        for offset in range(25)
    ]
    log += [
        message("test", 9, "ancient", epoch - timedelta(milliseconds=1), partition_id=5)
    ]
    log += [message("example", 9, "ancient", epoch, partition_id=5)]
    return log


def _generate_edge_case_ranges(rng, log, sample_size):
    ranges = [
        ("nowhere", 0, 0, 50),
        ("test", 99, 0, 50),
        ("notes", 0, -(10**18), 10**18),
    ]
    for topic, partition_id, offset, *_ in rng.sample(log, sample_size):
        start = offset + rng.choice([-30, -1, 0, 0, 1])
        end = start + rng.choice([-9, 0, 1, 2, 5, 5, 12, 30])
        ranges.append((topic, partition_id, start, end))
        if rng.random() < 0.2:
            ranges.append(rng.choice([ranges[-1], (topic, partition_id, end, end + 3)]))
    return [*ranges, ("example", 2, 2**32 + 300, 10**12), ("test", 1, 65_500, 65_600)]


def _generate_edge_case_persons(rng, ages):
    ids = [None, "", "id", "id", "id", *HIGH_CODE_POINT_CHARS, *map(str, range(30))]
    names = [name for name in EDGE_CASE_NAMES if name not in NAME_VARIANTS]
    versions = [1, 1, 2, 3, 70_000, _INT_MIN, _INT_MAX]
    persons = [tuple(map(rng.choice, (ids, names, ages, versions))) for _ in range(150)]
    chain_ids = rng.sample(range(1000), 40)
    for position, person_id in enumerate(chain_ids):
        persons += [
            (f"c{person_id}", f"link {position + step}", 30, step) for step in (0, 1)
        ]
    return [
        *persons,
        *persons[:10],
        ("nameless", None, None, 1),
        ("alone", "unique", 1, 1),
    ]
