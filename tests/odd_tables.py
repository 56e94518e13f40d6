"""Small input tables with frequent data quality issues of every kind. All data is synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import write_tables

HOT_USER = "0200000000FF"
USERS = [f"00000000{i:04X}" for i in range(24)] + ["", "00000000000a", "ĐỊA-CHỈ-🎬"]
ITEMS = [
    "1",
    "7",
    "007",
    "",
    " 7",
    "é",
    "e" + chr(0x301),
    chr(0xFFFF),
    "🎬",
    "x" * 1600,
]
ITEMS += [f"t{i}" for i in range(14)]

# Event sequences as sent by set-top boxes, including events that map to no service.
_EVENT_SEQUENCES = [
    [
        "EnterVOD",
        "EnterDetailVOD",
        "StartVOD",
        "GetDRMKeySuccessful",
        "PlayVOD",
        "StopVOD",
    ],
    ["EnterVOD", "SearchVOD", "StartVOD", "PlayVOD", "PauseVOD", "PlayVOD", "StopVOD"],
    ["PlayVOD", "StartVOD", "StopVOD", "PlayVOD", "EnterVOD", "StopVOD"],
    [
        "EnterIPTV",
        "StartChannel",
        "StopChannel",
        "StartChannel",
        "StopChannel",
        "StartChannel",
        "StopChannel",
    ],
    [
        "StartChannel",
        "GetDRMKeyFailed",
        "GetDRMKeyFailed",
        "StartVOD",
        "GetDRMKeyFailed",
    ],
    ["InsertFavorite", "RemoveFavorite", "InsertFavorite", "InsertFavorite", "PlayVOD"],
    ["StartTimeshift", "StopTimeshift", "RemoveFavorite", "Standby"],
    ["EnterFolderVOD", "EnterSearchVOD", "SearchVOD", "playvod", " StopVOD", "", None],
]
# Gaps between events, at and adjacent to every rule threshold.
_EVENT_GAPS_SEC = [0, 0, 0, 1, 5, 20, 30, 31, 59, 60, 300, 600, 601, 1800, 1801, 4000]
_RARE_EVENT_GAPS_SEC = [86_400, 86_401]
# Start times cover a year boundary, the model cutoffs, a daylight-saving gap and incorrect device clocks.
_START_TIMES = [
    datetime(2023, 12, 31, 23),
    datetime(2024, 1, 29),
    datetime(2024, 2, 20),
    datetime(2024, 3, 10, 1),
]
_OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2000, 1, 1),
    datetime(2036, 2, 29),
]

EDGE_CASE_LOG_LINES = [
    "",
    "   ",
    "42",
    "[]",
    "{}",
    "[{'Mac': 'A'}, {'mac': 'B', 'Event': 'PlayVOD'},]",
    "[{'Mac': 'A'}, 1]",
    "{'Mac': 'A'}{'Mac': 'B'}",
    "{'Mac': 'A'}, {'Mac': 'B'}",
    "{'Mac': 'A', 'Event': 'Sto",
    "{'Mac': 'A' 'Event': 'x'}",
    "{,}",
    "{'Mac'}",
    "dict(Mac='A')",
    "{'Mac': print('never run')}",
    "{**{'Mac': 'A'}}",
    '{"Mac": "A", "Ack": null}',
    "{'Mac': 'A', 'Junk': '\\xZZ'}",
    "{'Mac': 'A', 'LogID': 007}",
    "{'Mac': 'A', [1]: 2}",
    "  {u'MAC': u'\\xe1\\u0111', \"ItemId\": \"it's\", 'LogId': 7, 'AppName': True, 'Event': False,} ",
    "{'Mac': 'first', 'Event': 'x', 'Mac': 'last', 'Event': None}",
    "{'Mac': 'None', 'AppName': '', 'LogID': ' 1 ', 'Event': '\"quoted\"', 'ItemID': '$1\\\\'}",
    "{'Link': {'Event': 'LinkUp', 'Bands': [2, 5]}, 'Typed': \"', 'Mac': 'B\", 'Event': 'SearchVOD'}",
    "{'M\\x61c': 'escaped key', 'ItemID': 'a' 'b'} # trailing words",
    "{'ItemID': 12.50, 'LogID': -0, 'AppName': 1e3, 'Event': 0.00001, 'Mac': 0x1F}",
    "{'Mac': 'A', 'Trace': '" + "frame < " * 4000 + "'}",
    *(
        f"{{'Mac': 'A', 'RealTimePlaying': {value}}}"
        for value in [
            "' 12,5 '",
            "12.5",
            "3",
            "'-3'",
            "'NaN'",
            "None",
            "''",
            "' '",
            "'abc'",
            "'1,234.5'",
            "'1e2'",
        ]
    ),
    *(
        f"{{'Mac': 'A', 'Event': 'x', 'SessionMainMenu': '{value}'}}"
        for value in [
            "x:2024:02:29:01:02:03: 4,5",
            "x:2024:02:30:01:02:03:4",
            "x:2024:2:3:1:2:3:4",
            "x:2024",
            "",
            ":2024:03:10:02:30:00",
            "x:2024:01:01:24:00:00:1",
            "x:2024:01:01:23:59:60:1",
            "x:0000:01:01:00:00:00",
            "x:2024:01:01:00:00:00:7:more",
            "x:2024:01:01:00:00:001",
            "x: 2024:01:01:00:00:00:ms",
        ]
    ),
]

EDGE_CASE_REGISTRY_LINES = [
    "MAC\tdays",
    "",
    "SHORT\t5",
    "BOX1000000000000X\t5",
    "BOX1000000000001 5",
    "BÖX🎬000000000002\t7",
    *(
        f"BOX1{USERS[3]}{suffix}"
        for suffix in ["\t29", "\t29", "\\t30", "\t30\textra", "", ""]
    ),
    f"BOX2{USERS[3]}\t29",
    *(
        f"BOX1{user}\t{days}"
        for user, days in zip(
            USERS[4:],
            [
                "-1",
                " +007 ",
                "12.5",
                "n/a",
                "",
                "\t5",
                "2147483647",
                "2147483648",
                "١٢",
                "180",
            ],
        )
    ),
    *[f"BOX3{HOT_USER}\t400"] * 6,
]


def edge_case_log(seed=0, sittings=420):
    """Generate log rows with a hot key, heavy duplication, ties, dropped events, nulls and outlier timestamps."""
    rng = random.Random(seed)
    rows = []
    for _ in range(sittings):
        user = HOT_USER if rng.random() < 0.3 else rng.choice([*USERS, None])
        event_time = rng.choice(_START_TIMES) + timedelta(
            days=rng.choice([0, 0, 1, 2, 3, 7, 9]), minutes=rng.randrange(180)
        )
        event_time = (
            rng.choice(_OUTLIER_TIMESTAMPS) if rng.random() < 0.08 else event_time
        )
        is_clock_frozen = rng.random() < 0.1
        items = ITEMS[:2] if user == HOT_USER and rng.random() < 0.7 else ITEMS
        item = rng.choice(items)
        for event_name in rng.choice(_EVENT_SEQUENCES):
            event_time += timedelta(
                seconds=(
                    0
                    if is_clock_frozen
                    else rng.choice(_EVENT_GAPS_SEC * 3 + _RARE_EVENT_GAPS_SEC)
                )
            )
            item = rng.choice(items) if rng.random() < 0.25 else item
            played = rng.choice([0.0, 0.0, 12.25, 90.5, -3.0, 250_000.0])
            row = [
                user,
                rng.choice(["VOD", "IPTV", ""]),
                str(rng.randrange(12)),
                event_name,
                item,
                played,
                event_time,
                float(rng.randrange(3)),
            ]
            if rng.random() < 0.15:
                row[rng.choice([0, 1, 2, 3, 4, 6, 7])] = None
            rows += [tuple(row)] * rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2])
    rows += [(None, None, None, None, None, 0.0, None, None)] * 400
    for event_name in ("StartChannel", "PlayVOD"):
        rows += [
            (
                HOT_USER,
                "IPTV",
                "1",
                event_name,
                "7",
                1.0,
                _START_TIMES[1] + timedelta(hours=1),
                0.0,
            )
        ] * 300
    rows += [("only-untimed", None, None, "Standby", None, 0.0, None, None)]
    rng.shuffle(rows)
    return rows


def edge_case_users(seed=0):
    """Generate registry rows with duplicates, multi-device users, subscribers without events and a hot key."""
    rng = random.Random(seed)
    mac_addresses = [
        *USERS[2:],
        *USERS[2:8],
        HOT_USER,
        HOT_USER,
        "silent",
        "silent",
        "00000000000b",
    ]
    days = [None, -1, 0, 29, 30, 179, 180, 900]
    rows = [
        (user, rng.choice(["BOX1", "BOX2", "box1"]), rng.choice(days))
        for user in mac_addresses
    ]
    return (
        rows + rows[:4] + [(USERS[9], "BOX1", 5)] * 20 + [("silent", "BOX9", None)] * 12
    )


def edge_case_exports(seed=0):
    """Generate irregular registry snapshots with a missing month, intermittent devices, duplicates and tenure jumps."""
    rng, rows = random.Random(seed), []
    for user, device, days in edge_case_users()[:45]:
        churn_after_days = rng.choice([5, 40, 70, 400])
        for elapsed in (0, 9, 16, 40, 47, 66, 75, 76, 140, 170):
            days = (
                days
                if rng.random() < 0.8
                else rng.choice([None, -20, -elapsed, 25, 2**31 - 200])
            )
            row = (
                date(2023, 11, 21) + timedelta(elapsed),
                user,
                device,
                None if days is None else days + elapsed,
            )
            rows += (
                [row] * rng.choice([0, 1, 1, 1, 1, 2]) * (elapsed <= churn_after_days)
            )
    return rows


def as_line(row):
    """Serialize a log row to the raw line format sent by a set-top box."""
    user, app, logid, event_name, item, played, event_time, millis = row
    session = (
        f"x:{event_time:%Y:%m:%d:%H:%M:%S}:{millis}"
        if event_time
        else f"x:::::::{millis}"
    )
    return repr(
        {
            "Mac": user,
            "AppName": app,
            "LogID": logid,
            "Event": event_name,
            "ItemID": item,
            "RealTimePlaying": str(played).replace(".", ","),
            "SessionMainMenu": session,
        }
    )


def write_edge_case_tables(data_dir):
    """Write all input tables. The raw batch has duplicate, late and new events, new users and malformed lines."""
    log_rows = edge_case_log()
    incoming_rows = [
        row
        for row in edge_case_log(seed=1, sittings=60)[:500] + log_rows[:60]
        if row[0] not in USERS[:6]
    ]
    lines = [
        *map(as_line, incoming_rows),
        *EDGE_CASE_LOG_LINES,
        *EDGE_CASE_LOG_LINES[:8],
    ]
    file_names = ["log_a.txt", "log_b.txt", "log_b.txt", "log c+1%.txt"]
    log_lines = [
        (file_names[i % len(file_names)], i, line) for i, line in enumerate(lines)
    ]
    log_lines += [
        (file_name, 1, lines[0])
        for file_name in ("Log_a.txt", "backup_log.txt", "notes.txt")
    ]
    return write_tables(
        data_dir,
        lake_log=log_rows,
        lake_users=edge_case_users(),
        registry_exports=edge_case_exports(),
        log_lines=log_lines,
        registry_lines=[
            (3 * i, line) for i, line in enumerate(EDGE_CASE_REGISTRY_LINES)
        ],
    )
