"""Split multiline CSV files into records in parallel.

A task that starts mid-file cannot tell whether it is inside a quoted value. Each line's ending
quote state is therefore computed for both starting states, and these transitions are composed
within each file block and then across blocks (based on Ge et al., SIGMOD 2019). No task needs
more than one block, or one summary row per block of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tillwise.workspace import prepare_lookup_table, stage_as_parquet

_BLOCK_KEYS = ["file", "block"]

# A quote opens a value only at the start of a field. Elsewhere, as in 5" nails, it is a literal.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``text`` and ``is_header`` for every non-empty record.

    The files are scanned twice and shuffled once, and the records are staged in the shared folder.
    """
    fragments_df = stage_as_parquet(
        _join_lines(_read_lines_with_quote_state(spark, path), _BLOCK_KEYS), "records"
    )
    is_partial = col("starts_inside") | col("ends_inside")
    reassembled_df = _join_lines(fragments_df.filter(is_partial), ["file"])
    records_df = (
        fragments_df.filter(~is_partial)
        .drop("block")
        .unionByName(reassembled_df)
        .filter(col("text") != "")
    )
    header_positions_df = prepare_lookup_table(
        records_df.groupBy("file").agg(F.min("place").alias("first"))
    )
    is_header = (col("place") == col("first")).alias("is_header")
    return records_df.join(header_positions_df, "file").select(
        "file", "text", is_header
    )


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines and flag whether each starts and ends inside a quoted value."""
    block_offset = col("_metadata.file_block_start").alias("block")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        block_offset,
        struct(block_offset, monotonically_increasing_id().alias("line")).alias(
            "place"
        ),
        col("value").alias("text"),
        col("value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("from_outside"),
        concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("from_inside"),
    )
    cumulative_df = _accumulate_quote_state(
        lines_df, _position_ordered_window(_BLOCK_KEYS)
    )
    end_states = (
        max_by(name, "place").alias(name) for name in ("from_outside", "from_inside")
    )
    blocks_df = cumulative_df.groupBy(_BLOCK_KEYS).agg(
        F.min("place").alias("place"), *end_states
    )
    prev_block_state = (
        lag("from_outside", default=False)
        .over(_position_ordered_window(["file"]))
        .alias("entered_inside")
    )
    start_states_df = prepare_lookup_table(
        _accumulate_quote_state(blocks_df, _position_ordered_window(["file"])).select(
            *_BLOCK_KEYS, prev_block_state
        )
    )

    block_starts_inside = col("entered_inside")
    ends_inside = when(block_starts_inside, col("from_inside")).otherwise(
        col("from_outside")
    )
    prev_line_state = lag("ends_inside").over(_position_ordered_window(_BLOCK_KEYS))
    resolved_df = cumulative_df.join(start_states_df, _BLOCK_KEYS).withColumn(
        "ends_inside", ends_inside
    )
    return resolved_df.withColumn(
        "starts_inside", coalesce(prev_line_state, block_starts_inside)
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote-state transitions cumulatively over ``window``, for both starting states.

    A transition preserves the state, toggles it, or resets it to a constant. The result therefore
    depends only on the most recent reset and the parity of the toggles since then.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_parity = col("swapped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != toggle_parity),
        ignorenulls=True,
    ).over(window)

    def get_end_state(start_state: bool) -> Column:
        return coalesce(last_reset, lit(start_state)) != toggle_parity

    parity_df = transitions_df.withColumn(
        "swapped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    return parity_df.withColumns(
        {"from_outside": get_end_state(False), "from_inside": get_end_state(True)}
    )


def _join_lines(lines_df: DataFrame, keys: list[str]) -> DataFrame:
    """Concatenate the lines of each record within each group of ``keys``."""
    record_id = count_if(~col("starts_inside")).over(_position_ordered_window(keys))
    sorted_lines = sort_array(collect_list(struct("place", "text")))["text"]
    return (
        lines_df.withColumn("record", record_id)
        .groupBy(*keys, "record")
        .agg(
            F.min("place").alias("place"),
            array_join(sorted_lines, "\n").alias("text"),
            bool_and("starts_inside").alias("starts_inside"),
            bool_and("ends_inside").alias("ends_inside"),
        )
        .drop("record")
    )


def _position_ordered_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(keys).orderBy("place")
