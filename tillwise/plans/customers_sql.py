"""DuckDB reference queries for `tillwise.plans.customers`."""

from tillwise.plans.shared_sql import LAST_SALE_DATE, SALE_CENTS, round_half_even


def _rfm_values(end_date: str) -> str:
    return f"""
    SELECT customer_id, ({end_date} + 1 - max(datetime)::DATE)::INT AS recency,
           count(DISTINCT transaction_id) AS frequency,
           coalesce(sum({SALE_CENTS}), 0) / 100 AS monetary
    FROM sales_transactions
    WHERE customer_id IS NOT NULL AND datetime::DATE <= {end_date}
    GROUP BY customer_id
    """


def _quantile_bin(measure: str, quantiles: int) -> str:
    """Return SQL for the bin index, scaling values so every interpolated edge is an integer."""
    scaled_value = f"round({measure} * 100) * {quantiles}"
    probabilities = [step / quantiles for step in range(quantiles + 1)]
    edges = f"list_distinct([round(q) FOR q IN quantile_cont({scaled_value}, {probabilities}) OVER ()])"
    num_edges_below = f"len([edge FOR edge IN {edges} IF edge < {scaled_value}])"
    return f"if(len({edges}) > 1, greatest({num_edges_below} - 1, 0), NULL)::INT"


def _rfm_scores(values_sql: str, quantiles: int = 4) -> str:
    return f"""
    SELECT *, {quantiles} - {_quantile_bin("recency", quantiles)} AS r_quartile,
           1 + {_quantile_bin("frequency", quantiles)} AS f_quartile,
           1 + {_quantile_bin("monetary", quantiles)} AS m_quartile
    FROM ({values_sql})
    """


def _rfm_labels(scores_sql: str) -> str:
    return f"""
    SELECT *, (100 * r_quartile + 10 * f_quartile + m_quartile)::VARCHAR AS rfm_score,
           CASE WHEN rfm_score IN ('434', '443', '444') THEN 'Champions'
                WHEN rfm_score IN ('333', '334', '343', '344') THEN 'Loyal'
                WHEN rfm_score IN ('234', '243', '244') THEN 'Potential Loyalists'
                WHEN rfm_score IN ('133', '134', '143', '144') THEN 'New Customers'
                WHEN rfm_score IN ('222', '223', '232', '233') THEN 'Need Attention'
                WHEN rfm_score IN ('221', '231', '321', '322') THEN 'About to Sleep'
                WHEN rfm_score IN ('121', '122', '131', '132', '211', '212') THEN 'At Risk'
                WHEN rfm_score = '112' THEN 'Hibernating'
                WHEN rfm_score = '111' THEN 'Lost'
                WHEN r_quartile + f_quartile + m_quartile >= 11 THEN 'Champions'
                WHEN r_quartile + f_quartile + m_quartile >= 9 THEN 'Loyal'
                WHEN r_quartile + f_quartile + m_quartile = 8 THEN 'Potential Loyalists'
                WHEN r_quartile + f_quartile + m_quartile IN (6, 7) THEN 'Need Attention'
                WHEN r_quartile + f_quartile + m_quartile = 5 THEN 'Hibernating' END AS rfm_segment
    FROM ({scores_sql})
    """


def _affinity_segments(customers_sql: str) -> str:
    return f"""
    WITH compared AS (
        SELECT *, promo_sensitivity >= median(promo_sensitivity) OVER () AS sensitive,
               frequency >= median(frequency) OVER () AS frequent
        FROM ({customers_sql})
    )
    SELECT * EXCLUDE (sensitive, frequent),
           CASE WHEN sensitive AND frequent THEN 'promo_lover'
                WHEN sensitive AND NOT frequent THEN 'price_sensitive'
                WHEN NOT sensitive AND frequent THEN 'loyal_full_price'
                ELSE 'occasional' END AS segment
    FROM compared
    """


def _customer_segments(scores_sql: str) -> str:
    return _affinity_segments(f"""
    SELECT *, 1 - (m_quartile - 1) / nullif(max(m_quartile) OVER () - 1, 0) AS promo_sensitivity
    FROM ({_rfm_labels(scores_sql)})
    """)


_PROMOTED_SHARE = (
    f"{round_half_even('10000 * count(promotion_id)', 'count(*)')} / 10000"
)

RFM_VALUES = _rfm_values(LAST_SALE_DATE)

RFM_SCORES = _rfm_scores(RFM_VALUES)

RFM_SEGMENT_LABELS = (
    f"SELECT customer_id, rfm_score, rfm_segment FROM ({_rfm_labels(RFM_SCORES)})"
)

CUSTOMER_SEGMENTS = _customer_segments(RFM_SCORES)

MEASURED_PROMO_SEGMENTS = _affinity_segments(f"""
SELECT customer_id, count(DISTINCT transaction_id) AS frequency,
       {_PROMOTED_SHARE} AS promo_sensitivity
FROM sales_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
""")

SEGMENT_COUNTS = f"""
WITH segmented AS MATERIALIZED ({CUSTOMER_SEGMENTS}),
     labels(scheme, label) AS (SELECT 'rfm_segment', rfm_segment FROM segmented
                               UNION ALL SELECT 'segment', segment FROM segmented)
SELECT scheme, label, count(*) AS customers,
       (row_number() OVER (PARTITION BY scheme ORDER BY count(*) DESC, label))::INT AS size_rank
FROM labels
WHERE label IS NOT NULL
GROUP BY scheme, label
"""

SEGMENT_MIGRATION = f"""
SELECT if(earlier.customer_id IS NULL, 'none', coalesce(earlier.rfm_segment, 'unscored'))
       AS from_segment,
       coalesce(latest.rfm_segment, 'unscored') AS to_segment, count(*) AS customers
FROM ({RFM_SEGMENT_LABELS}) latest
LEFT JOIN ({_rfm_labels(_rfm_scores(_rfm_values(f"({LAST_SALE_DATE} - 60)")))}) earlier
       ON earlier.customer_id = latest.customer_id
GROUP BY ALL
"""

CUSTOMER_BEHAVIOUR = f"""
SELECT customer_id, count(*) AS total_purchases,
       coalesce(sum(amount), 0) / 100 AS total_spend,
       coalesce({round_half_even("sum(amount)", "count(amount)")}, 0) / 100 AS avg_basket_size,
       {round_half_even("100 * count(*)", "count(DISTINCT datetime::DATE)")} / 100 AS purchase_frequency,
       date_diff('second', max(datetime), (SELECT max(datetime) FROM sales_transactions)) // 86400
       AS days_since_last_purchase,
       count(DISTINCT product_id) AS unique_products, count(DISTINCT store_id) AS unique_stores,
       coalesce({round_half_even("100 * sum(qty)", "count(qty)")}, 0) / 100 AS avg_qty_per_txn,
       {_PROMOTED_SHARE} AS promo_sensitivity
FROM (SELECT *, {SALE_CENTS} AS amount FROM sales_transactions)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

CUSTOMER_PROFILES = f"""
WITH behaviour AS ({CUSTOMER_BEHAVIOUR})
SELECT * FROM customer_master JOIN behaviour USING (customer_id)
UNION ALL
SELECT *, 0, 0, 0, 0, -1, 0, 0, 0, 0 FROM customer_master ANTI JOIN behaviour USING (customer_id)
"""

# CSV does not distinguish empty strings from nulls.
CUSTOMER_SCORECARD = f"""
WITH sales_transactions AS (
    SELECT nullif(COLUMNS('.*_id'), '') AS '\\0', datetime, price, qty FROM main.sales_transactions
), customer_master AS (
    SELECT * REPLACE (nullif(customer_id, '') AS customer_id) FROM main.customer_master
)
SELECT customer_id, nullif(customer_name, '') AS customer_name,
       nullif(membership_tier, '') AS membership_tier, total_purchases, avg_basket_size,
       profiles.promo_sensitivity, recency, frequency, monetary,
       r_quartile AS r_score, f_quartile AS f_score, m_quartile AS m_score, rfm_segment, segment
FROM ({CUSTOMER_PROFILES}) profiles
LEFT JOIN ({_customer_segments(_rfm_scores(RFM_VALUES, 5))}) USING (customer_id)
"""
