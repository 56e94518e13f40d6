"""Helpers to build small tables, run plain SQL over them and compare results."""

import ast
import math
import re
import warnings
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from viewtrail import schemas
from viewtrail.functions.literals import RECORD_KEYS
from viewtrail.operators.skew import MIN_SLICE_ROWS_SETTING
from viewtrail.rules import SERVICE_EVENTS

MONDAY = datetime(2024, 1, 1)

# Exercise large-scale code paths on small inputs: split hot keys and disable automatic broadcast joins.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

TABLE_SCHEMAS = {
    "lake_log": schemas.LOG_SCHEMA,
    "lake_users": schemas.USERS_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "registry_lines": schemas.REGISTRY_LINES_SCHEMA,
    "registry_exports": schemas.REGISTRY_EXPORTS_SCHEMA,
    "event_services": schemas.EVENT_SERVICES_SCHEMA,
}


def event(
    user,
    event_name,
    event_time,
    item=None,
    played=0.0,
    app=None,
    logid=None,
    millis=None,
):
    """Build a log row. ``event_time`` is a datetime, None, or an offset in seconds from `MONDAY`."""
    timestamp = (
        MONDAY + timedelta(seconds=event_time)
        if isinstance(event_time, int)
        else event_time
    )
    return (user, app, logid, event_name, item, float(played), timestamp, millis)


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, rows, schema=schemas.LOG_SCHEMA):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet. ``event_services`` defaults to the standard mapping, the rest to empty."""
    rows_by_table.setdefault(
        "event_services",
        [(e, service) for service, events in SERVICE_EVENTS.items() for e in events],
    )
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def write_landing(landing_dir, data_dir, names=None):
    """Write the raw tables in ``data_dir`` to ``landing_dir`` as text files. ``names`` filters the log files."""
    lines_by_file = {
        "user_info.txt": [line for _, line in read_rows(data_dir, "registry_lines")]
    }
    for file_name, _, line in read_rows(data_dir, "log_lines"):
        if names is None or file_name in names:
            lines_by_file.setdefault(file_name, []).append(line)
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    for file_name, lines in lines_by_file.items():
        (Path(landing_dir) / file_name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(landing_dir)


def get_file_mtimes(directory):
    """Return the modification time of each file under ``directory``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def unreadable(paths):
    """Temporarily overwrite files with null bytes so that any job reading them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            map(tuple, column.to_pylist())
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return list(zip(*columns))


def read_rows(data_dir, table_name):
    return collect_rows(pq.read_table(Path(data_dir) / f"{table_name}.parquet"))


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that rows and their duplicate counts match, ignoring order and floating-point rounding error."""
    actual = Counter(collect_rows(actual))
    expected = Counter(collect_rows(expected))
    unexpected = sorted((actual - expected).elements(), key=_sort_key)
    missing = sorted((expected - actual).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run over ``data_dir``."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def reference_decode(line, keys=RECORD_KEYS):
    """Parse a raw line into tuples of strings, or None if malformed. Pure-Python reference for the decoder."""
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            parsed = ast.literal_eval(line.strip(" \t"))
    except (SyntaxError, ValueError, TypeError):
        return None
    records = parsed if isinstance(parsed, list) else [parsed]
    if not all(isinstance(record, dict) for record in records):
        return None
    normalized = [
        {str(key).lower(): value for key, value in record.items()} for record in records
    ]
    return [tuple(_as_text(record.get(key)) for key in keys) for record in normalized]


def reference_clean(lines):
    """Convert raw lines to log rows. Pure-Python reference for the cleaning step."""
    rows = []
    for line in lines:
        records = reference_decode(line)
        for *string_fields, played, session in (
            [(None,) * 7] if records is None else records
        ):
            session_fields = (session or "").split(":") + [""] * 8
            seconds = _parse_number(played or "")
            seconds = 0.0 if seconds is None or math.isnan(seconds) else seconds
            rows.append(
                (
                    *string_fields,
                    seconds,
                    _parse_timestamp(session_fields[1:7]),
                    _parse_number(session_fields[7]),
                )
            )
    return rows


def read_delivery_rows(data_dir):
    """Read the raw batch in ``data_dir`` and return its cleaned log rows."""
    return reference_clean(
        line
        for name, _, line in read_rows(data_dir, "log_lines")
        if name.startswith("log")
    )


def reference_audiences(data_dir, target_event):
    """Return the distinct users per item for log rows whose event is ``target_event``."""
    audiences = {}
    for user, _, _, event_name, item, *_ in read_rows(data_dir, "lake_log"):
        if event_name == target_event and user is not None and item is not None:
            audiences.setdefault(item, set()).add(user)
    return audiences


def _as_text(value):
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def _parse_number(text):
    try:
        return float(text.replace(",", "."))
    except ValueError:
        return None


def _parse_timestamp(fields):
    if not re.fullmatch(r"[0-9]{4}(:[0-9]{2}){5}", ":".join(fields)):
        return None
    try:
        return datetime(*map(int, fields))
    except ValueError:
        return None


def _get_column_types(table):
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), round(value, 6))
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
