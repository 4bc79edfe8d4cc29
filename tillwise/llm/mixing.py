"""Mix sources to target weights by Poisson resampling, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillwise.workspace import prepare_lookup_table, checkpoint, get_full_parallelism

# Beyond this many standard deviations, a Poisson tail is below the precision of a double.
_TAIL_STDDEVS = 9


def repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``chars``, target ``share`` and mean replication ``rate`` of each ``source``.

    The target size is ``epochs`` times the input character count. ``weights`` need not sum to 1,
    and omitted sources get weight 0. By default, a source is weighted by its size to the power
    ``exponent``: 1 preserves the proportions and 0 weights all sources equally. A null source is
    treated as a separate source, and a source with no text gets rate 0.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs and weights must not be negative")
    chars = coalesce(F.sum(length("text")), lit(0)).alias("chars")
    target_weight = (
        F.pow("chars", exponent) if weights is None else _lookup_source_weight(weights)
    )
    weight = when(col("chars") > 0, target_weight).otherwise(0.0)
    sources = checkpoint(
        documents.groupBy("source").agg(chars).withColumn("weight", weight)
    )
    total_chars, total_weight = sources.agg(
        F.sum("chars"), F.sum(col("weight").cast("decimal(38, 18)"))
    ).first()
    share = col("weight") / float(total_weight or 1)
    rate = try_divide(share * epochs * float(total_chars or 0), col("chars"))
    return sources.select(
        "source", "chars", share.alias("share"), coalesce(rate, lit(0.0)).alias("rate")
    )


def replicate(
    documents: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Repeat each row a Poisson-distributed number of times, with its source's ``rate`` as mean.

    The count is drawn by inverse transform sampling from a hash of ``seed`` and ``doc_id``, so it
    is deterministic across runs and retries. Rows with a null id are hashed by text. Rows sharing
    an id get the same count and are each repeated. The output is sorted globally by a second hash,
    so a seed gives the same random order on any cluster, regardless of source size.

    All columns are preserved and texts are never truncated. Empty input returns no rows.
    If ``numbered`` is set, ``copy`` (0-based) and ``shuffle_key`` are added, replacing any existing
    columns with those names.
    """
    sampling_key = coalesce(col("doc_id").cast("string"), col("text"))
    rows = documents.select(
        struct("*").alias("row"), xxhash64(lit(seed), sampling_key).alias("draw")
    )
    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = col("fewest") + size(
        F.filter("steps", lambda cdf_value: cdf_value <= uniform)
    )
    copies = (
        rows.join(
            prepare_lookup_table(_build_poisson_cdf(rates)),
            col("row.source").eqNullSafe(col("source")),
        )
        .select(
            "row",
            "draw",
            posexplode(array_repeat(lit(0), n_copies)).alias("copy", "zero"),
        )
        .select("row", "copy", xxhash64("draw", "copy").alias("shuffle_key"))
    )
    # Hashes are uniform, so equal ranges give balanced partitions without a sort's sampling pass.
    n_partitions = get_full_parallelism(documents.sparkSession)
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + (1 << 31)) * n_partitions, 32
    )
    partitioned = copies.repartitionById(n_partitions, partition_id.cast("int"))
    shuffled = partitioned.sortWithinPartitions("shuffle_key", "row.text")
    added_cols = ["copy", "shuffle_key"] if numbered else []
    input_cols = [
        col("row")[name].alias(name) for name in documents.drop(*added_cols).columns
    ]
    return shuffled.select(*input_cols, *added_cols)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"),
        lit(list(by_source.values())).cast("array<double>"),
    )
    fallback_weight = when(
        col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return coalesce(try_element_at(weight_map, col("source")), fallback_weight)


def _build_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF values as ``steps``, starting at the count ``fewest``.

    Probabilities are computed from ratios of consecutive terms to avoid underflow at any rate.
    """
    rate, count = col("rate"), col("count")
    margin = _TAIL_STDDEVS * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - margin), lit(0)).cast("int")
    counts = explode(sequence(min_count, ceil(rate + margin).cast("int"))).alias(
        "count"
    )
    source_window = Window.partitionBy("source")
    log_ratio = when(count > min_count, log(rate / count)).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .select("source", "rate", counts)
        .withColumn("mass", exp(F.sum(log_ratio).over(source_window.orderBy(count))))
        .withColumn("below", F.sum("mass").over(source_window.orderBy(count)))
        .withColumn("step", col("below") / F.max("below").over(source_window))
        .groupBy("source")
        .agg(
            F.min(count).alias("fewest"),
            sort_array(collect_list("step")).alias("steps"),
        )
    )
