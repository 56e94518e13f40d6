"""Parse the Python dict literals that set-top boxes write, one per log line.

They are not JSON (``u'...'``, ``None``, ``\\xe1``, trailing commas), so ``from_json`` cannot parse them.
Nearly all are flat dicts of scalars, which take a regex fast path in the JVM. Only lines that don't
match fall back to Python's ``ast.literal_eval``, which defines what is valid.
"""

from __future__ import annotations

import ast
import warnings
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase keys to extract for the lake. Casing varies in the device logs.
RECORD_KEYS = (
    "mac",
    "appname",
    "logid",
    "event",
    "itemid",
    "realtimeplaying",
    "sessionmainmenu",
)

_ESCAPE = r"""\\(?:[\\'"nrt]|x\p{XDigit}{2}|u\p{XDigit}{4})"""
_IN_SINGLE = r"[^'\\\x00-\r]*+"
_IN_DOUBLE = r'[^"\\\x00-\r]*+'
_PLAIN_STRING = f"""'{_IN_SINGLE}'|"{_IN_DOUBLE}\""""
_ANY_STRING = f"""'{_IN_SINGLE}(?:{_ESCAPE}{_IN_SINGLE})*+'|"{_IN_DOUBLE}(?:{_ESCAPE}{_IN_DOUBLE})*+\""""
# Match only numbers whose text round-trips through Python unchanged.
_BARE_VALUE = r"None|True|False|-?(?!0\.000)(?:0|[1-9]\d{0,7})\.(?:\d{0,5}[1-9]|0)|0|-?[1-9]\d{0,17}"
_PREFIX = """(?:u(?=['"]))?"""


def extract_flat_tokens(line: Column, keys: Sequence[str] = RECORD_KEYS) -> Column:
    """Extract the raw value token for each of ``keys``, for use with `is_flat` and `extract_flat_value`."""
    # One capture group per requested key; duplicate keys keep the last value.
    captured = "|".join(
        f"""(?i:'{key}'|"{key}") *: *{_PREFIX}({_PLAIN_STRING}|{_BARE_VALUE})"""
        for key in keys
    )
    ignored = f"""(?!.(?i:{"|".join(keys)})['"])(?:{_PLAIN_STRING}) *: *{_PREFIX}(?:{_ANY_STRING}|{_BARE_VALUE})"""
    # The last group captures the closing brace, which indicates that the entire line was parsed.
    dict_pattern = rf"\A(?: *\{{(?: *{_PREFIX}(?:{captured}|{ignored}) *(?:,|(?=\}})))*+ *(\}}) *\z|(?s:.*))"
    replacement = "\n".join(f"${group}" for group in range(1, len(keys) + 2))
    return F.split(F.regexp_replace(line, dict_pattern, replacement), "\n")


def is_flat(tokens: Column) -> Column:
    """Check whether the line matched the flat dict pattern, meaning ``tokens`` are valid."""
    return F.try_element_at(tokens, F.lit(-1)).eqNullSafe("}")


def extract_flat_value(tokens: Column, index: int) -> Column:
    """Return the value of the key at ``index`` as a string."""
    token = F.get(tokens, index)
    return (
        F.when(token.startswith("'"), F.btrim(token, F.lit("'")))
        .when(token.startswith('"'), F.btrim(token, F.lit('"')))
        .when(token == "True", "true")
        .when(token == "False", "false")
        .when(~token.isin("", "None"), token)
    )


def parse_literal_records(line: Column, keys: Sequence[str] = RECORD_KEYS) -> Column:
    """Parse a line into records, each an array of the values for ``keys``.

    A dict yields one record, a list of dicts yields one per element, and anything else yields null.
    The input is never executed.
    """

    # Nested helpers are serialized with the UDF, so executors don't need this package installed.
    def to_string(value: object) -> str | None:
        if value is None:
            return None
        text = str(value).lower() if isinstance(value, bool) else str(value)
        # Older devices escape emoji as surrogate pairs. Combine the pairs and replace lone surrogates.
        return (
            text
            if text.isascii()
            else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        )

    def parse_record(node: ast.expr) -> list[str | None]:
        if not isinstance(node, ast.Dict):
            raise ValueError("not a dict")
        fields = {}
        for key, value in zip(
            map(ast.literal_eval, node.keys), map(ast.literal_eval, node.values)
        ):
            fields[key.lower() if isinstance(key, str) else key] = value
        return [to_string(fields.get(key)) for key in keys]

    def parse_line(text: str) -> list[list[str | None]] | None:
        try:
            node = ast.parse(text.strip(" \t"), mode="eval").body
            return [
                parse_record(item)
                for item in (node.elts if isinstance(node, ast.List) else [node])
            ]
        except (
            SyntaxError,
            ValueError,
            TypeError,
            OverflowError,
            MemoryError,
            RecursionError,
        ):
            return None

    @F.arrow_udf("array<array<string>>")
    def decode_literals(lines: pa.Array) -> pa.Array:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            records = [
                None if text is None else parse_line(text) for text in lines.to_pylist()
            ]
        return pa.array(records, pa.list_(pa.list_(pa.string())))

    return decode_literals(F.make_valid_utf8(line))
