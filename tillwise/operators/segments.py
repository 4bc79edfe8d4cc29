"""Customer segmentation by recency, frequency and monetary value (RFM) and promotion affinity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    try_divide,
    when,
)

from tillwise.functions.calendar import DateSpan, date_span, last_sale_date, sale_date
from tillwise.functions.columns import flag, total
from tillwise.functions.money import from_cents, sale_cents
from tillwise.operators.customers import filter_card_sales, promoted_share
from tillwise.operators.ordering import exact_quantiles
from tillwise.settings import RFM_QUANTILES
from tillwise.workspace import checkpoint, run_concurrently

RFM_MEASURES = ("recency", "frequency", "monetary")
RFM_SCORE_COLUMNS = ("r_quartile", "f_quartile", "m_quartile")
QUARTILES = 4

# Explicit RFM scores per segment. The digits are recency, frequency and monetary value; 4 is best.
SEGMENT_RFM_SCORES = {
    "Champions": ("434", "443", "444"),
    "Loyal": ("333", "334", "343", "344"),
    "Potential Loyalists": ("234", "243", "244"),
    "New Customers": ("133", "134", "143", "144"),
    "Need Attention": ("222", "223", "232", "233"),
    "About to Sleep": ("221", "231", "321", "322"),
    "At Risk": ("121", "122", "131", "132", "211", "212"),
    "Hibernating": ("112",),
    "Lost": ("111",),
}
# Unlisted scores fall back to the first segment whose minimum digit sum they meet.
SEGMENT_SCORE_THRESHOLDS = {
    "Champions": 11,
    "Loyal": 9,
    "Potential Loyalists": 8,
    "Need Attention": 6,
    "Hibernating": 5,
    "Lost": 3,
}

FULL_PRICE_SEGMENT = "loyal_full_price"


def compute_rfm_values(
    sales: DataFrame, as_of: dt.date | Column | None = None
) -> DataFrame:
    """Compute days since last purchase, distinct transaction count and net spend per customer.

    Recency is relative to ``as_of``, which defaults to the day after the latest sale in ``sales``.
    """
    as_of = date_add(last_sale_date(sales), 1) if as_of is None else lit(as_of)
    return (
        filter_card_sales(sales)
        .groupBy("customer_id")
        .agg(
            F.max(sale_date()).alias("last_purchase"),
            count_distinct("transaction_id").alias("frequency"),
            from_cents(total(sale_cents())).alias("monetary"),
        )
        .withColumn("recency", datediff(as_of, "last_purchase"))
        .select("customer_id", *RFM_MEASURES)
    )


def add_rfm_scores(rfm_values: DataFrame, quantiles: int = RFM_QUANTILES) -> DataFrame:
    """Score each measure from 1 to ``quantiles``, favouring recent, frequent and high spenders.

    Quantiles are exact. Ties always share a score, so duplicate quantile edges produce fewer
    distinct scores. A measure that is constant across customers is uninformative and scores null.
    """
    if not 2 <= quantiles <= 9:
        raise ValueError("A score is one digit, so there must be 2 to 9 quantiles.")
    checkpointed = checkpoint(rfm_values)
    probabilities = [Fraction(step, quantiles) for step in range(quantiles + 1)]
    edges = exact_quantiles(checkpointed, RFM_MEASURES, probabilities)
    recency, frequency, monetary = (
        _quantile_bin(name, edges[name]) for name in RFM_MEASURES
    )
    return checkpointed.withColumns(
        dict(zip(RFM_SCORE_COLUMNS, (quantiles - recency, frequency + 1, monetary + 1)))
    )


def add_rfm_labels(
    scored: DataFrame, segment_scores: Mapping[str, Sequence[str]] = SEGMENT_RFM_SCORES
) -> DataFrame:
    """Add the three-digit ``rfm_score`` and ``rfm_segment``; both are null if any score is null."""
    rfm_score = concat(*(col(name).cast("string") for name in RFM_SCORE_COLUMNS))
    digit_sum = sum(map(col, RFM_SCORE_COLUMNS))
    segment = coalesce(
        *(
            when(col("rfm_score").isin(*scores), name)
            for name, scores in segment_scores.items()
        ),
        *(
            when(digit_sum >= threshold, name)
            for name, threshold in SEGMENT_SCORE_THRESHOLDS.items()
        ),
    )
    return scored.withColumn("rfm_score", rfm_score).withColumn("rfm_segment", segment)


def add_estimated_sensitivity(scored: DataFrame) -> DataFrame:
    """Estimate ``promo_sensitivity`` from spend: 1 in the lowest quartile, 0 in the highest."""
    max_score = lit(scored.agg(F.max("m_quartile")).first()[0]).cast("int")
    spend_level = try_divide(col("m_quartile") - 1, max_score - 1)
    return scored.withColumn("promo_sensitivity", 1 - spend_level)


def add_affinity_segment(customers: DataFrame) -> DataFrame:
    """Add ``segment`` by comparing ``promo_sensitivity`` and ``frequency`` with their medians.

    ``customers`` is scanned several times and should be cached or checkpointed.
    """
    measures = ["promo_sensitivity", "frequency"]
    medians = exact_quantiles(customers, measures, [Fraction(1, 2)])
    is_sensitive, is_frequent = (
        col(name) >= next(iter(medians[name]), None) for name in measures
    )
    segment = (
        when(is_sensitive & is_frequent, "promo_lover")
        .when(is_sensitive, "price_sensitive")
        .when(~is_sensitive & is_frequent, FULL_PRICE_SEGMENT)
        .otherwise("occasional")
    )
    return customers.withColumn("segment", segment)


def build_rfm_segments(
    sales: DataFrame,
    as_of: dt.date | Column | None = None,
    quantiles: int = RFM_QUANTILES,
) -> DataFrame:
    """Every buyer's RFM values, scores and named segment."""
    return add_rfm_labels(add_rfm_scores(compute_rfm_values(sales, as_of), quantiles))


def customer_segments(sales: DataFrame, quantiles: int = RFM_QUANTILES) -> DataFrame:
    """Build RFM and promotion-affinity segments, estimating promotion sensitivity from spend."""
    return add_affinity_segment(
        add_estimated_sensitivity(build_rfm_segments(sales, None, quantiles))
    )


def build_measured_promo_segments(sales: DataFrame) -> DataFrame:
    """Build promotion-affinity segments from observed promotion usage."""
    promo_usage = (
        filter_card_sales(sales)
        .groupBy("customer_id")
        .agg(
            count_distinct("transaction_id").alias("frequency"),
            promoted_share().alias("promo_sensitivity"),
        )
    )
    return add_affinity_segment(checkpoint(promo_usage))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Count customers per RFM and promotion-affinity segment, ranked by size within each scheme."""
    rank_window = Window.partitionBy("scheme").orderBy(desc("customers"), "label")
    return (
        segments.unpivot([], ["rfm_segment", "segment"], "scheme", "label")
        .filter(col("label").isNotNull())
        .groupBy("scheme", "label")
        .agg(count("*").alias("customers"))
        .withColumn("size_rank", row_number().over(rank_window))
    )


def compute_segment_migration(sales: DataFrame, lookback_days: int) -> DataFrame:
    """Count customers by RFM segment ``lookback_days`` before the last sale and current segment.

    ``none`` marks customers with no purchases at the earlier date; ``unscored`` marks a null segment.
    """
    sales_span = date_span(sales, sale_date())

    def build_labels(span: DateSpan) -> DataFrame:
        segments = build_rfm_segments(
            sales.filter(span.contains(sale_date())), span.following(1).first
        )
        return segments.select("customer_id", coalesce("rfm_segment", lit("unscored")))

    spans = (sales_span.drop_last(lookback_days), sales_span)
    previous, current = run_concurrently(
        sales.sparkSession, (partial(build_labels, span) for span in spans)
    )
    return (
        current.toDF("customer_id", "to_segment")
        .join(previous.toDF("customer_id", "from_segment"), "customer_id", "left")
        .fillna({"from_segment": "none"})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )


def approx_quartile_edges(rfm_values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each measure's quartiles in one pass, with relative rank error ``1 / accuracy``."""
    probabilities = [step / QUARTILES for step in range(1, QUARTILES)]
    return (
        rfm_values.unpivot([], list(RFM_MEASURES), "measure", "value")
        .groupBy("measure")
        .agg(
            percentile_approx("value", probabilities, accuracy).alias("edges"),
            count("*").alias("customers"),
        )
        .select("*", posexplode("edges").alias("index", "edge"))
        .withColumn("percent", (col("index") + 1) * (100 // QUARTILES))
        .select("measure", "percent", "edge", "customers")
    )


def _quantile_bin(measure: str, quantiles: Sequence[float]) -> Column:
    """Return the zero-based bin index, using distinct quantiles as right-inclusive bin edges."""
    edges = sorted(set(quantiles))
    if len(edges) < 2:
        return lit(None).cast("int")
    return sum((flag(col(measure) > edge) for edge in edges[1:-1]), lit(0))
