"""Small test tables covering many edge cases. All values are synthetic, including the malformed lines."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_SCORE_FIELDS = {"user_id": _ID, "score_date": pa.date32(), "score": pa.int32()}
_EVENT_FIELDS = {
    "category": _TEXT,
    "product": _TEXT,
    "user_id": _TEXT,
    "event_time": _TIME,
    "event_type": _TEXT,
}
SCHEMAS = {
    "click_events": {**_EVENT_FIELDS, "received_at": _TIME},
    "click_lines": {"file_id": _ID, "line_no": _ID, "line_text": _TEXT},
    "scores_old": {"row_no": _ID, **_SCORE_FIELDS},
    "scores_new": {"row_no": _ID, **_SCORE_FIELDS},
    "score_lines": {"file_id": _ID, "line_no": _ID, "side": _TEXT, "line_text": _TEXT},
    "score_exports": {"row_no": _ID, "export_date": pa.date32(), **_SCORE_FIELDS},
    "score_changes": {
        "change_no": _ID,
        **_SCORE_FIELDS,
        "status": _TEXT,
        "received_at": _TIME,
    },
}

CLICK_HEADER = "category,product,userId,eventTime,eventType"
SCORE_HEADER = "user_id,date,score"

_CATEGORIES = ["books"] * 3 + ["tea, coffee", "Books", "", None]
_USERS = ["u1", "u1", "u2", "u3", " u1", "", None]
_PRODUCTS = [
    *"AABBCDEFGHIJK",
    "a",
    "",
    " A ",
    '14" wide',
    "x,y",
    "é",
    "é",
    "\U0001f33f",
    "￮",
    None,
]
_EVENT_TYPES = ["view"] * 3 + [
    "stock_check",
    "cart_add",
    "login",
    "LOGIN",
    "unknown",
    "a>b",
    "",
    None,
]
_EVENT_GAPS = [
    0,
    0,
    0,
    0.4,
    0.6,
    1,
    1,
    7,
    30,
    59,
    60,
    61,
    240,
    299,
    299.5,
    300,
    300.5,
    301,
    899,
    900,
    3600,
]
_ARRIVAL_DELAYS = [0] * 12 + [
    5,
    1800,
    3599,
    3600,
    3600.5,
    3601,
    -5,
    -3600,
    -3601,
    90_000,
    700_000,
]

# Times just before midnight, a week boundary, both DST transitions, the Unix epoch and the 32-bit timestamp overflow.
_START_TIMES = [
    datetime(2023, 10, 10, 23, 50),
    datetime(2023, 10, 15, 23, 50),
    datetime(2023, 10, 22, 23, 55),
    datetime(2023, 11, 5, 0, 50),
    datetime(2023, 11, 5, 1, 50),
    datetime(2023, 11, 5, 23, 50),
    datetime(2023, 3, 12, 1, 55),
    datetime(2023, 3, 12, 2, 55),
    datetime(1969, 12, 31, 23, 55),
    datetime(2038, 1, 19, 3, 10),
]

_MALFORMED_CLICK_LINES = [
    "",
    "   ",
    ",,,,",
    "upstream timed out",
    CLICK_HEADER,
    "#books,A,u1,2023-10-10 23:51:00,view",
    "books,A,u1",
    "books,A,u1,2023-10-10 23:51:00",
    "books,A,u1,2023-10-10 23:51:00,view,",
    "books,A,u1,2023-10-10 23:51:00,view,retry,2",
    '"books","","u1","2023-10-10 23:51:00.5",""',
    'books,"A,u1,2023-10-10 23:51:00,view',
    'books,A,u1,2023-10-10 23:51:00,"view, cut off',
    r'books,"back\\slash",u1,2023-10-10 23:51:00,vi"ew',
    *(
        f"books,A,u1,{time},view"
        for time in (
            "2023-02-29 10:00:00",
            "2023-10-10 24:00:00",
            "2023-10-10 23:59:60",
            "2023-10-10T23:51:00",
            "2023-10-10",
            " 2023-10-10 23:51:00",
            "2023-10-10 23:51:00.",
            "2023-10-10 23:51:00.1234567",
            "0000-00-00 00:00:00",
        )
    ),
]

_MALFORMED_SCORE_LINES = [
    "",
    " ",
    ",,",
    SCORE_HEADER,
    "1,2023-10-09",
    "1,2023-10-09,5,manual",
    '"+1","2023-10-09","007"',
    "1,2023-10-09,12.5",
    "1,2023-10-09, 5",
    "1,2023-10-09,2147483648",
    "1,2023-10-09,٥",
    "1,2023-02-30,5",
    "1,2023-10-9,5",
    "9223372036854775808,2023-10-09,5",
]


def _generate_click_events(rng):
    events = []
    for _ in range(110):
        category = rng.choice(_CATEGORIES)
        user = rng.choice(_USERS)
        event_time = rng.choice(_START_TIMES)
        product = rng.choice(_PRODUCTS)
        n_events, gaps = rng.choice(
            [
                (1, _EVENT_GAPS),
                (8, _EVENT_GAPS),
                (25, _EVENT_GAPS),
                (25, _EVENT_GAPS),
                (60, _EVENT_GAPS[:10]),
            ]
        )
        for _ in range(n_events):
            event_time += timedelta(seconds=rng.choice(gaps))
            product = product if rng.random() < 0.5 else rng.choice(_PRODUCTS)
            received_at = (
                event_time if event_time.year == 2023 else _START_TIMES[0]
            ) + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS))
            event_type = (
                rng.choice(_EVENT_TYPES)
                if n_events < 60
                else rng.choice(["view"] + [None] * 12)
            )
            events.append(
                (
                    category,
                    product,
                    user,
                    None if rng.random() < 0.02 else event_time,
                    event_type,
                    received_at,
                )
            )
    events += rng.sample(events, 60)
    events += [
        (*event[:5], event[5] + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS)))
        for event in rng.sample(events, 60)
    ]
    rng.shuffle(events)
    return events


def _generate_score_records(rng, count):
    dates = [date(2023, 10, 26) + timedelta(days=2 * step) for step in range(9)]
    dates += [None, date(1970, 1, 1), date(2099, 1, 1)]
    users = [*range(12), None, -1, 2**63 - 1]
    values = [1, 1, 1, 2, 3, None, 0, -250, 2**31 - 1]
    return [
        (rng.choice(users), rng.choice(dates), rng.choice(values)) for _ in range(count)
    ] + [(99, None, 1)]


def csv_line(values):
    """Serialize a record in the CSV dialect of the input files."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + field.replace('"', '\\"') + '"' if {",", '"'} & set(field) else field
        for field in fields
    )


def _split_into_files(rng, header, lines, file_ids):
    """Distribute lines randomly across files. The last file contains only its header."""
    lines_by_file = {file_id: [header] for file_id in file_ids}
    for line in rng.sample(lines, len(lines)):
        lines_by_file[rng.choice(file_ids[:-1])].append(line)
    return [
        (file_id, line_no, line)
        for file_id, file_lines in lines_by_file.items()
        for line_no, line in enumerate(file_lines, 1)
    ]


def make_edge_case_tables(seed):
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    click_lines = [
        csv_line(event[:5]) for event in _generate_click_events(rng)
    ] + _MALFORMED_CLICK_LINES
    score_lines = [
        (file_id, line_no, side, line)
        for side, file_ids in {
            "old": [11, 12, 13],
            "new": [21, 22, 23],
            "Old": [31, 32],
            "": [41, 42],
        }.items()
        for file_id, line_no, line in _split_into_files(
            rng,
            SCORE_HEADER,
            [
                *map(csv_line, _generate_score_records(rng, 150)),
                *_MALFORMED_SCORE_LINES,
            ],
            file_ids,
        )
    ]
    # The November 5 export has no record with a non-null key.
    exports = [
        (date(2023, 11, day), *record)
        for day in (1, 2, 4, 9, 10)
        for record in _generate_score_records(rng, 250)
    ]
    exports.append((date(2023, 11, 5), None, None, 1))
    statuses = [
        "inserted",
        "updated",
        "updated",
        "deleted",
        "deleted",
        "UPDATED",
        "deleted ",
        None,
    ]
    changes = [
        (
            3 * i - 30,
            *record,
            rng.choice(statuses),
            datetime(2023, 11, 15) + timedelta(hours=rng.randrange(72)),
        )
        for i, record in enumerate(_generate_score_records(rng, 300))
    ]
    return {
        "click_events": _generate_click_events(rng),
        "click_lines": _split_into_files(
            rng, CLICK_HEADER, click_lines, [10, 11, 12, 13]
        ),
        "scores_old": [
            (row_no, *record)
            for row_no, record in enumerate(_generate_score_records(rng, 250))
        ],
        "scores_new": [
            (row_no, *record)
            for row_no, record in enumerate(_generate_score_records(rng, 250))
        ],
        "score_lines": score_lines,
        "score_exports": [(row_no, *record) for row_no, record in enumerate(exports)],
        "score_changes": changes + rng.sample(changes, 20),
    }


def write_tables(data_dir, tables):
    """Write the tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, record)) for record in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
