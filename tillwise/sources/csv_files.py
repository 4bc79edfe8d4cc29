"""Read and write UTF-8 CSV with a header and RFC 4180 quoting.

A round trip preserves leading and trailing spaces, commas, quotes, backslashes, line breaks and
all Unicode. Empty strings and nulls are written identically, and both are read back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_csv,
    inline,
    input_file_name,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_replace,
    rtrim,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillwise.sources.csv_records import read_records
from tillwise.sources.files import child_path
from tillwise.sources.schemas import require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Limit file size, since multiline CSV is cheapest to read back from small files.
_MAX_ROWS_PER_FILE = 1_000_000
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
# The only line separator that `from_csv` recognises, regardless of its options.
_END_OF_RECORD = "\uffff"
_CORRUPT_RECORD_COLUMN = "_unparsed_record"
_STRICT_OPTIONS = {
    "enforceSchema": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def csv_path(folder: str, name: str) -> str:
    """Return the path of the CSV table ``name``: a single file or a folder of part files."""
    return child_path(folder, f"{name}.csv")


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` to ``folder`` as the CSV table ``name``, overwriting any previous export."""
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
    ).csv(csv_path(folder, name), mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    multiline: bool = True,
    crlf: bool = True,
    max_whole_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``schema`` columns by header name, with the same parsing rules at any file size.

    Records may end in LF, CRLF or a mix of both. Extra columns, blank lines and a byte-order mark
    are ignored. Missing columns and malformed records raise an error instead of producing nulls.

    With ``multiline``, quoted values may contain line breaks and each file is read by one task.
    If any file exceeds ``max_whole_file_bytes``, `read_records` splits the files instead, at the
    cost of a shuffle. Without ``multiline``, files are always split and a multiline value is an
    error. Disable ``crlf`` for files from `write_csv` to preserve a trailing carriage return in
    the last column.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_types = {field.name: field.dataType for field in target_schema}
    options = _CSV_OPTIONS | _STRICT_OPTIONS | (_MULTILINE_OPTIONS if multiline else {})
    header = spark.read.options(**options).csv(path).columns
    columns = [*header[:-1], last_column := header[-1].removesuffix("\r")]
    require_columns(path, column_types, columns)

    # The multiline parser supports only one line separator, so strip the CR of a CRLF separately.
    columns_to_trim = (
        {last_column: column_types.get(last_column, StringType())}
        if multiline and crlf
        else {}
    )
    read_types = {
        name: data_type
        for name, data_type in column_types.items()
        if name not in columns_to_trim
    }
    fields = [
        StructField(name, read_types.get(name, StringType()))
        for name in [*header, _CORRUPT_RECORD_COLUMN]
    ]
    if multiline and _has_file_above(spark, path, max_whole_file_bytes):
        records_df = read_records(spark, path)
        parsed_df = _parse_records(records_df, StructType(fields), options).toDF(
            *columns, _CORRUPT_RECORD_COLUMN
        )
    else:
        reader = spark.read.options(**options).schema(StructType(fields))
        parsed_values = struct(*(name for name in column_types if name in columns))
        is_valid_record = _validate_record(
            input_file_name(), col(_CORRUPT_RECORD_COLUMN), parsed_values
        )
        parsed_df = (
            reader.csv(path)
            .toDF(*columns, _CORRUPT_RECORD_COLUMN)
            .filter(is_valid_record)
        )

    missing_columns = {
        name: lit(None).cast(column_types[name])
        for name in column_types
        if name not in columns
    }
    trimmed_columns = {
        name: _strip_carriage_return(name, data_type)
        for name, data_type in columns_to_trim.items()
    }
    return parsed_df.withColumns(trimmed_columns | missing_columns).select(
        *column_types
    )


def _has_file_above(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether any file exceeds ``max_bytes``, without reading file contents."""
    files_df = spark.read.format("binaryFile").load(path)
    return not files_df.filter(col("length") > max_bytes).isEmpty()


def _parse_records(
    records_df: DataFrame, schema: StructType, options: dict
) -> DataFrame:
    """Parse the output of `read_records`, failing if a header does not match the schema."""
    header = [name.lower() for name in schema.names[:-1]]
    field_names = [
        *(f"_{index}" for index in range(len(header))),
        _CORRUPT_RECORD_COLUMN,
    ]
    actual_header = from_csv(
        lower("text"), ", ".join(f"{name} string" for name in field_names), options
    )
    expected_header = struct(*map(lit, header), lit(None).cast("string"))
    message = format_string(
        "CSV header does not conform to the schema in %s: %s", "file", "text"
    )
    is_data = when(~col("is_header"), True).when(
        actual_header == expected_header, False
    )

    def is_valid_record(row: Column) -> Column:
        return _validate_record(
            col("file"), rtrim(row[_CORRUPT_RECORD_COLUMN], lit(_END_OF_RECORD)), row
        )

    # Without a line terminator, the parser would add a quote to a last field with unescaped quotes.
    terminated_record = concat("text", lit(_END_OF_RECORD))
    # Parse inside a generator so each record is parsed once and validated before downstream filters.
    valid_rows = F.filter(
        array(from_csv(terminated_record, schema.toDDL(), options)), is_valid_record
    )
    return records_df.filter(is_data.otherwise(raise_error(message))).select(
        inline(valid_rows)
    )


def _validate_record(
    file_path: Column, corrupt_record: Column, parsed_values: Column
) -> Column:
    """Build a predicate that drops blank lines and raises an error on malformed records.

    Referencing the file path and parsed values stops Spark from pruning either, so malformed
    records are detected regardless of downstream filters and projections.
    """
    message = "Malformed record in %s: %s read as %s"
    return (
        when(corrupt_record.isNull(), True)
        .when(corrupt_record.rlike(r"^\s*$"), False)
        .otherwise(
            raise_error(
                format_string(
                    message, file_path, corrupt_record, parsed_values.cast("string")
                )
            )
        )
    )


def _strip_carriage_return(column_name: str, data_type: DataType) -> Column:
    text = nullif(regexp_replace(col(f"`{column_name}`"), r"\r\z", ""), lit(""))
    if isinstance(data_type, StringType):
        return text
    return from_csv(
        text, f"value {data_type.simpleString()}", _CSV_OPTIONS | {"mode": "FAILFAST"}
    ).value
