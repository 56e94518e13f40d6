"""Tests for decoding and cleaning against a Python reference. Raw lines are synthetic, many deliberately malformed."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    reference_decode,
    read_delivery_rows,
    create_df,
    read_rows,
)
from viewtrail import schemas
from viewtrail.functions import literals, parsing
from viewtrail.operators import cleaning
from viewtrail.queries import cleaning as queries
from viewtrail.sources.tables import Tables


def numbered(lines):
    return [("log", line_no, line) for line_no, line in enumerate(lines)]


def expected_records(log_lines):
    rows = []
    for file_name, line_no, line in log_lines:
        records = reference_decode(line)
        for record_no, record in enumerate(
            [(None,) * 7] if records is None else records, 1
        ):
            rows.append((file_name, line_no, record_no, records is None, *record))
    return [row for row in rows if row[0].startswith("log")]


def test_decoding_matches_python_reference(spark, folder):
    assert_same_rows(
        queries.decode_log_records(spark, folder),
        expected_records(read_rows(folder, "log_lines")),
    )


def test_cleaning_matches_python_reference(spark, folder):
    log_df = queries.clean_log(spark, folder)
    assert log_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.LOG_SCHEMA
    ]
    assert_same_rows(log_df, read_delivery_rows(folder))


def test_timestamp_and_play_time_queries_match_python_reference(spark, folder):
    rows = read_delivery_rows(folder)
    timestamps_df = queries.session_timestamp(spark, folder).select(
        "sessiontimestamp", "millis"
    )
    assert_same_rows(timestamps_df, [row[6:] for row in rows])
    play_times_df = queries.normalize_play_time(spark, folder).select("realtimeplaying")
    assert_same_rows(play_times_df, [row[5:6] for row in rows])


def test_clean_log_parses_typical_line(spark):
    line = (
        "{'Mac': '00000000000A', 'AppName': 'VOD', 'LogId': '04', 'Event': 'StopVOD', 'ItemID': 17, "
        "'RealTimePlaying': '100,5', 'SessionMainMenu': 'x:2024:01:01:10:02:00:250'}"
    )
    log_df = cleaning.clean_log(
        create_df(spark, numbered([line]), schemas.LOG_LINES_SCHEMA)
    )
    expected = (
        "00000000000A",
        "VOD",
        "04",
        "StopVOD",
        "17",
        100.5,
        datetime(2024, 1, 1, 10, 2),
        250.0,
    )
    assert_same_rows(log_df, [expected])


def test_duplicate_keys_use_last_value_in_flat_and_nested_records(spark):
    lines = [
        "{'Mac': 'a', 'mac': 'b', 'Mac': 'c'}",
        "{'Mac': 'a', 'mac': 'b', 'Mac': 'c', 'nested': []}",
    ]
    records_df = cleaning.decode_log_records(
        create_df(spark, numbered(lines), schemas.LOG_LINES_SCHEMA)
    )
    assert_same_rows(records_df.select("mac"), [("c",), ("c",)])


def test_decoding_handles_escaped_surrogates_and_pathological_lines(spark):
    high, low = chr(0xD83C), chr(0xDFAC)
    lines = [
        ascii({"Mac": high + low}),
        ascii({"Mac": high}),
        "[" * 5000,
        "{'Mac': 'a\0'}",
        "-" * 90_000 + "1",
    ]
    lines.append("{" + "'k': 1, " * 20_000 + "'Mac': 'wide'}")
    records_df = cleaning.decode_log_records(
        create_df(spark, numbered(lines), schemas.LOG_LINES_SCHEMA)
    )
    assert_same_rows(
        records_df.select("mac"),
        [("🎬",), (chr(0xFFFD),), (None,), (None,), (None,), ("wide",)],
    )


def test_most_lines_avoid_python_fallback(spark, sample_folder):
    is_flat = literals.is_flat(literals.extract_flat_tokens(F.col("line")))
    assert (
        Tables(spark, sample_folder)
        .log_lines.agg(F.avg(is_flat.cast("int")))
        .first()[0]
        > 0.9
    )


_KEYS = st.sampled_from(
    ["'Mac'", '"Event"', "u'ItemId'", "'RealTimePlaying'", "'Other'", "'Macs'", "1"]
)
_VALUES = st.one_of(
    st.one_of(st.text(), st.integers(), st.floats(), st.none(), st.booleans()).map(
        repr
    ),
    st.text().map(lambda text: "u" + ascii(text)),
    st.from_regex(r"-?[0-9]{1,10}(\.[0-9]{0,8})?", fullmatch=True),
    st.text("'\"\\ux1a,:} ", max_size=8).map("'{}'".format),
)


@st.composite
def raw_lines(draw):
    pairs = [
        f"{key}{draw(st.sampled_from([':', ' : ']))}{value}"
        for key, value in draw(st.dictionaries(_KEYS, _VALUES, max_size=4)).items()
    ]
    line = "{" + ", ".join(pairs) + draw(st.sampled_from(["}", "}", ",}", " } "]))
    drop_index = draw(st.integers(0, 4 * len(line)))
    return line[:drop_index] + line[drop_index + 1 :]


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=["too_slow"],
)
@given(st.lists(raw_lines(), min_size=60, max_size=60))
def test_decoding_generated_lines_matches_python_reference(spark, lines):
    records_df = cleaning.decode_log_records(
        create_df(spark, numbered(lines), schemas.LOG_LINES_SCHEMA)
    )
    assert_same_rows(records_df.drop("line"), expected_records(numbered(lines)))


def test_parse_decimal_returns_null_for_suffixed_and_hex_numbers(spark):
    expected = {
        "30d": None,
        "5F ": None,
        "1.d": None,
        "0x1p3": None,
        "1e3": 1000.0,
        " 1,5": 1.5,
        "inf": float("inf"),
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(input_df.select("text", parsing.parse_decimal(F.col("text"))).collect())
        == expected
    )
