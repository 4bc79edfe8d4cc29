"""Strict validation of the raw CSV lines that tills export.

Spark's CSV reader repairs malformed quoting, pads short lines and parses numbers and timestamps
leniently. To avoid recording sales with guessed values, each line is matched against the exact
format instead, and invalid lines are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from tillwise.sources.schemas import SALE_COLUMNS

LINE_KEYS = ["file_name", "line_no"]
STATUS_OK = "ok"

_HEADER = ",".join(SALE_COLUMNS)
_REQUIRED_COLUMNS = ("transaction_id", "datetime", "store_id")

# A byte-order mark at the start of a line, or a carriage return at its end.
_LINE_TRIM_PATTERN = r"\A\uFEFF|\r\z"
# An RFC 4180 field. The quantifiers are possessive, so very long fields need no backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# In each pattern below, capture group 1 holds the value.
_DATETIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\z"
_PRICE_PATTERN = r"\A(-?\d+(?:\.\d\d?)?)\z"
_QUANTITY_PATTERN = r"\A(-?\d+)(?:\.0)?\z"


def parse_till_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``(file_name, line_no, line)`` into a ``status`` and, if ``ok``, typed columns.

    Empty lines and headers are dropped. An invalid line gets the first status that applies, in
    this order: ``bad_shape``, ``missing_required``, ``bad_datetime``, ``bad_number``.
    """
    raw_cols = {name: col(f"raw_{name}") for name in SALE_COLUMNS}

    def parse_field(name: str, pattern: str, data_type: str) -> Column:
        return regexp_extract(raw_cols[name], pattern, 1).try_cast(data_type)

    def is_malformed(name: str) -> Column:
        return raw_cols[name].isNotNull() & col(name).isNull()

    unquoted_cols = {
        f"raw_{name}": _field_value(index) for index, name in enumerate(SALE_COLUMNS)
    }
    typed_cols = raw_cols | {
        "datetime": parse_field("datetime", _DATETIME_PATTERN, "timestamp_ntz"),
        "price": parse_field("price", _PRICE_PATTERN, "double"),
        "qty": parse_field("qty", _QUANTITY_PATTERN, "int"),
    }
    status = (
        when(~array_size("fields").eqNullSafe(len(SALE_COLUMNS)), "bad_shape")
        .when(
            concat(*(raw_cols[name] for name in _REQUIRED_COLUMNS)).isNull(),
            "missing_required",
        )
        .when(is_malformed("datetime"), "bad_datetime")
        .when(is_malformed("price") | is_malformed("qty"), "bad_number")
        .otherwise(STATUS_OK)
    )
    is_accepted = col("status") == STATUS_OK
    return (
        lines.withColumn("text", regexp_replace("line", _LINE_TRIM_PATTERN, ""))
        .filter(~col("text").isin("", _HEADER))
        .withColumn("fields", _split_fields(col("text")))
        .withColumns(unquoted_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
        .withColumns({name: when(is_accepted, col(name)) for name in SALE_COLUMNS})
        .select(*LINE_KEYS, "line", "status", *SALE_COLUMNS)
    )


def accepted_sales(parsed_lines: DataFrame) -> DataFrame:
    """Return the typed sales from valid lines, with their source file and line number."""
    return parsed_lines.filter(col("status") == STATUS_OK).select(
        *LINE_KEYS, *SALE_COLUMNS
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    return parsed_lines.filter(col("status") != STATUS_OK).select(
        *LINE_KEYS, "status", "line"
    )


def _split_fields(text: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), fields
    )


def _field_value(index: int) -> Column:
    field = get("fields", index)
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
