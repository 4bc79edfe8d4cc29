"""Column profiling and audience size estimation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    trunc,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import DoubleType, StringType

from tillwise.functions.calendar import sale_date
from tillwise.functions.columns import null_to_zero
from tillwise.operators.interactions import PAIR_KEYS
from tillwise.workspace import create_local_dataframe

_COLUMN_KEYS = ["table_name", "column_name"]
# Sketches of 2**13 buckets have a standard error of about 1.2%.
_SKETCH_BITS = 13


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per column, plus total length for string columns."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
        values = (
            (
                col(field.name) + 0.0
                if isinstance(field.dataType, DoubleType)
                else col(field.name)
            )
            for field in table.schema
        )
        string_values = table.select(*(value.cast("string") for value in values)).toDF(
            *table.columns
        )
        unpivoted = string_values.unpivot([], table.columns, "column_name", "value")
        return unpivoted.withColumn("table_name", lit(name))

    all_values = reduce(
        DataFrame.unionByName, (unpivot_table(*entry) for entry in tables.items())
    )
    column_stats = (
        all_values.groupBy(*_COLUMN_KEYS, "value")
        .count()
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(col("count") * length("value")).alias("total_chars"),
        )
    )
    column_metadata = create_local_dataframe(
        all_values.sparkSession,
        [
            (name, field.name, isinstance(field.dataType, StringType))
            for name, table in tables.items()
            for field in table.schema
        ],
        "table_name string, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, _COLUMN_KEYS, "left").select(
        *_COLUMN_KEYS,
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("is_text"), null_to_zero("total_chars")).alias("total_chars"),
    )


def approx_product_reach(sales: DataFrame) -> DataFrame:
    """Estimate distinct buyers of each product per month (``yyyy-MM``) and overall (``all``).

    Only fixed-size HyperLogLog sketches are shuffled; monthly sketches are merged for the total.
    """
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    month = format_string("%04d-%02d", year("month"), F.month("month"))
    return (
        sales.dropna(subset=PAIR_KEYS)
        .groupBy("product_id", trunc(sale_date(), "month").alias("month"))
        .agg(count("*").alias("sales_rows"), buyer_sketch.alias("buyers"))
        .withColumn("period", explode(array(month, lit("all"))))
        .groupBy("product_id", "period")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )
