"""A small dataset covering the edge cases that the table schemas allow.

All phone numbers, consent values and malformed lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywave.functions.wire import HEADER
from tallywave.sources.tables import TABLE_SCHEMAS
from tests.support import ROME, md5, rome

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

NUMBERS = ["007", "7", " 7", *(f"9990{n:02}" for n in range(11))]
SIGNATURES = [
    "video",
    "web",
    "talk",
    "Video",
    " web",
    "vidéo",
    "動画",
    "😀",
    "～",
    'a"b',
    '"open',
    "\\N",
    "#x",
]
UNPRINTABLE_SIGNATURES = [None, "", "a,b", "two\nlines", "tab\t", "\0nul"]
CONSENT_VALUES = ["yes"] * 8 + [
    "no",
    "no",
    "Yes",
    " yes",
    "",
    None,
    'say "yes"',
    "yes,\nplease",
]
USAGES = [0.0, -0.0, 250.0, 1000.25, 4000.0, 4000.0, 8000.0, 9000.0, 1e7, -5000.0]
INVALID_USAGES = [None, float("nan"), float("inf"), float("-inf")]
DELAYS = [0, 1, 20, 99.5, 100, 100.5, 101, 4000, 3 * 86400, 604800, 604801, -7200]

# Month and year boundaries, both DST transitions, and enough days at the same hour to build baselines.
ANCHOR_TIMESTAMPS = [
    *map(
        rome,
        [
            "2025-10-26T02:55",
            "2025-10-31T23:25",
            "2025-10-31T23:55",
            "2025-12-31T23:55",
        ],
    ),
    *map(
        rome,
        [
            "2026-03-29T01:55",
            "2025-11-04T00:55",
            "2025-11-18T09:00",
            "2025-11-25T09:00",
        ],
    ),
    *(rome(f"2025-{month}-0{day}T09:00") for month in (10, 12) for day in (1, 2, 5)),
    rome("2026-01-02T09:00"),
]
MALFORMED_LINES = [
    "",
    "   ",
    HEADER,
    ",,,",
    ",web,1,01/11/2025-10:00:00",
    "007,web,1",
    "007,web,1,01/11/2025-10:00:00,",
    "007;web;1;01/11/2025-10:00:00",
    *(
        f"007,web,{usage},01/11/2025-10:00:00"
        for usage in ["", "NaN", "1e3", " 1", "1.", "+1", "١", "1 "]
    ),
    *(
        f"007,web,{usage},01/11/2025-10:00:00"
        for usage in ["-0", "000000000000000000012", "0.50"]
    ),
    *(
        f"007,web,9000,{time}"
        for time in ["31/11/2025-10:00:00", "1/11/2025-10:00:00", "01/11/2025-24:00:00"]
    ),
    *(
        f"007,web,9000,{time}"
        for time in [
            "01/11/2025-10:00:60",
            "01/11/2025-10:00:00 ",
            "29/02/2025-10:00:00",
        ]
    ),
    *(
        f"007,\0nul,9000,{time}"
        for time in ["30/03/2025-02:30:00", "26/10/2025-02:30:00"]
    ),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of the input table ``name`` to one Parquet file."""
    fields = map(str.split, TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows to a data directory; unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def record(
    number,
    signature,
    usage,
    event_ts: datetime | None,
    arrival_ts: datetime | None = None,
) -> tuple:
    """Build a ``usage_records`` row partitioned by local arrival date; ``arrival_ts`` defaults to ``event_ts``."""
    arrival_ts = arrival_ts or event_ts
    local_arrival = arrival_ts.astimezone(ROME)
    return (
        number,
        signature,
        usage,
        event_ts,
        arrival_ts,
        local_arrival.year,
        local_arrival.month,
        local_arrival.day,
    )


def write_edge_case_tables(data_dir: Path, seed: int = 5) -> str:
    rng = random.Random(seed)

    def random_number() -> str:
        return "007" if rng.random() < 0.33 else rng.choice(NUMBERS)

    def random_signature(choices: list) -> str | None:
        return rng.choice(choices if rng.random() < 0.4 else choices[:3])

    def random_timestamp() -> datetime:
        seconds = rng.randrange(40) * 30 + rng.choice([0, 0, 0, 1, 29, 0.5, 29.999999])
        return rng.choice(ANCHOR_TIMESTAMPS) + timedelta(seconds=seconds)

    def random_arrival(event_ts: datetime) -> datetime:
        return event_ts + timedelta(seconds=rng.choice(DELAYS))

    def random_csv_line(subscriber: str, event_ts: datetime) -> str:
        fields = (
            subscriber,
            random_signature([*SIGNATURES, ""]),
            rng.choice(USAGES),
            event_ts.astimezone(ROME),
        )
        return "{},{},{:.2f},{:%d/%m/%Y-%H:%M:%S}".format(*fields)

    all_signatures = SIGNATURES + UNPRINTABLE_SIGNATURES
    records = []
    for _ in range(2500):
        event_ts = random_timestamp()
        row = record(
            rng.choice([md5(random_number())] * 30 + [None, "", "number", md5("")]),
            random_signature(all_signatures),
            rng.choice(USAGES * 3 + INVALID_USAGES),
            rng.choice([event_ts] * 40 + [None, rome("2000-01-01T00:00:10")]),
            random_arrival(event_ts),
        )
        records += [row] * rng.choice([1] * 20 + [2, 3])

    csv_lines = [
        (random_csv_line(random_number(), event_ts), event_ts)
        for event_ts in (random_timestamp() for _ in range(500))
    ]
    csv_lines += [(text, random_timestamp()) for text in MALFORMED_LINES]
    payloads = [(text.encode(), event_ts) for text, event_ts in csv_lines]
    payloads += [
        (raw, random_timestamp())
        for raw in (None, b"\xff\xfe", b"007,w\xe9b,1,01/11/2025-10:00:00")
    ]
    payloads += [
        (b"007,web,1,01/11/2025-10:00:00" + line_ending, random_timestamp())
        for line_ending in (b"\n", b"\r")
    ]
    messages = [
        (index * 3, payload, random_arrival(event_ts))
        for index, (payload, event_ts) in enumerate(payloads)
    ]
    messages += rng.choices(messages, k=40) + [messages[0]] * 200
    rng.shuffle(messages)

    files = {"year=2024/month=2/day=29/only-a-header.csv": [HEADER, ""]}
    for text, event_ts in csv_lines + [
        (random_csv_line(md5(random_number()), event_ts), event_ts)
        for event_ts in (random_timestamp() for _ in range(300))
    ]:
        local_arrival = random_arrival(event_ts).astimezone(ROME)
        path = f"year={local_arrival.year}/month={local_arrival.month}/day={local_arrival.day}/{rng.randrange(2)}.csv"
        files.setdefault(path, [HEADER] * rng.randrange(2)).append(text)

    consent_numbers = [*NUMBERS[:-2] * 2, None, "", "unused"]
    consents = [
        (index * 2, number, rng.choice(CONSENT_VALUES))
        for index, number in enumerate(consent_numbers)
    ]
    consents.append((1000, "007", "yes"))
    rng.shuffle(consents)
    updates = [
        (
            index,
            rng.choice([random_number()] * 20 + [None, ""]),
            rng.choice(CONSENT_VALUES),
            changed_ts,
            random_arrival(changed_ts),
        )
        for index, changed_ts in enumerate(random_timestamp() for _ in range(500))
    ]
    return write_tables(
        data_dir,
        usage_records=records,
        usage_messages=messages,
        lake_lines=[
            (path, n, text)
            for path, lines in files.items()
            for n, text in enumerate(lines, 1)
        ],
        consents=consents,
        consent_updates=updates + rng.choices(updates, k=30),
        allowances=[
            (
                subscriber,
                rng.choice(["small", "large", None]),
                rng.choice([None, 0, 8000, 16000, 10**8, 2**62]),
            )
            for subscriber in NUMBERS[1:-1]
        ]
        + [("007", "large", 2 * 10**7)],
        campaign_offers=[
            (
                index,
                rng.choice([md5(random_number())] * 20 + [None]),
                random_signature(all_signatures),
                random_timestamp(),
                outcome,
            )
            for index, outcome in enumerate(rng.choices([True, False, None], k=300))
        ],
        signature_rules=[
            ("video", "media", 12000),
            ("web", None, None),
            ("", "blank", -1),
            ("idle", "media", 1),
        ],
    )
