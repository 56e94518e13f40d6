"""Test data quality reports on raw deliveries against pure-Python reference implementations."""

import math
import re
from collections import defaultdict
from datetime import date, datetime

from tests.odd_tables import as_line
from tests.support import (
    assert_same_rows,
    reference_clean,
    reference_decode,
    event,
    read_rows,
    write_tables,
)
from viewtrail.functions.clock import DAY
from viewtrail.queries.quality import delivery_lateness, firmware_fault_rates


def test_lateness_bucket_boundaries(spark, tmp_path):
    offsets = [DAY, DAY - 1, 0, -1, -7 * DAY, -7 * DAY - 1, None]
    lines = [
        ("log_20240101_0.txt", n, as_line(event("u", "e", offset)))
        for n, offset in enumerate(offsets)
    ]
    lines += [("log_20240101_0.txt", 9, ""), ("log_20240230_0.txt", 1, lines[0][2])]
    assert_same_rows(
        delivery_lateness(spark, write_tables(tmp_path, log_lines=lines)),
        [
            ("log_20240101_0.txt", date(2024, 1, 1), 8, 1, 1, 1, 2, 1, 5),
            ("log_20240230_0.txt", None, 1, *[0] * 5, 1),
        ],
    )


def test_delivery_lateness_matches_reference(spark, folder):
    times = defaultdict(list)
    malformed_counts = defaultdict(int)
    expected = []
    for name, _, line in read_rows(folder, "log_lines"):
        times[name] += [row[6] for row in reference_clean([line])]
        malformed_counts[name] += reference_decode(line) is None
    for name in (name for name in times if name.startswith("log")):
        date_match, dates = re.search(r"\d{8}", name), [
            time.date() for time in times[name] if time
        ]
        day = date_match and datetime.strptime(date_match[0], "%Y%m%d").date()
        ages = [(day - event_date).days for event_date in dates if day]
        age_counts = [
            sum(age < 0 for age in ages),
            sum(1 <= age <= 7 for age in ages),
            sum(age > 7 for age in ages),
        ]
        null_times = times[name].count(None) - malformed_counts[name]
        expected.append(
            (
                name,
                day,
                len(times[name]),
                malformed_counts[name],
                null_times,
                *age_counts,
                len(set(dates)),
            )
        )
    assert_same_rows(delivery_lateness(spark, folder), expected)


def test_failure_on_any_firmware_counts_against_each_duplicate_start(spark, tmp_path):
    events = [("1.0", "StartVOD", 0)] * 2 + [
        ("1.0", "StartChannel", -1),
        ("", "GetDRMKeyFailed", 30),
    ]
    lines = [
        as_line(event("u", name, sec, "7"))[:-1] + f", 'Firmware': {version!r}}}"
        for version, name, sec in events
    ]
    lines += ["cut off", "[{'firmware': '', 'RealTimePlaying': '-1'}]"]
    folder = write_tables(
        tmp_path, log_lines=[("log", number, line) for number, line in enumerate(lines)]
    )
    assert_same_rows(
        firmware_fault_rates(spark, folder),
        [
            ("1.0", 3, 0, 0, 0, 0.0, 3, 2, 2 / 3),
            ("", 2, 0, 1, 1, 0.5, 0, 0, None),
            (None, 1, 1, 0, 0, 1.0, 0, 0, None),
        ],
    )


def is_bad_play_time(text):
    try:
        return not 0 <= float((text or "").strip(" ").replace(",", ".") or 0) < math.inf
    except ValueError:
        return True


def test_firmware_fault_rates_match_reference(spark, folder):
    faults = defaultdict(list)
    starts = defaultdict(list)
    failures = defaultdict(list)
    for line in (
        line
        for name, _, line in read_rows(folder, "log_lines")
        if name.startswith("log")
    ):
        records = reference_decode(line, ["firmware", "realtimeplaying"])
        for (version, play_time), row in zip(
            records or [(None, None)], reference_clean([line])
        ):
            user, _, _, name, item, _, time, _ = row
            faults[version].append(
                (
                    records is None,
                    records is not None and time is None,
                    is_bad_play_time(play_time),
                )
            )
            if None not in (user, item, time):
                starts[version] += [(user, item, time)] * (
                    name in ("StartVOD", "StartChannel")
                )
                failures[user, item] += [time] * (name == "GetDRMKeyFailed")
    expected = []
    for version, flags in faults.items():
        failed = [
            any(0 <= (f - time).total_seconds() <= 30 for f in failures[u, i])
            for u, i, time in starts[version]
        ]
        fault_stats = (
            len(flags),
            *map(sum, zip(*flags)),
            sum(map(any, flags)) / len(flags),
        )
        failure_rate = sum(failed) / len(failed) if failed else None
        expected.append((version, *fault_stats, len(failed), sum(failed), failure_rate))
    assert_same_rows(firmware_fault_rates(spark, folder), expected)
