"""DuckDB reference queries for the output of `tillwise.streaming.jobs` on the complete input."""

from tillwise.plans import loading_sql
from tillwise.plans.customers_sql import RFM_VALUES
from tillwise.plans.recommender_scoring_sql import SCORED_REQUESTS

DAILY_DEMAND_WITH_ROWS = """
SELECT product_id, store_id, datetime::DATE AS date, coalesce(sum(qty), 0)::BIGINT AS daily_qty,
       count(*) AS sales_rows
FROM sales_transactions
WHERE product_id IS NOT NULL
GROUP BY ALL
"""

LATEST_TRANSACTIONS = loading_sql.LATEST_TRANSACTIONS

CUSTOMER_RFM = f"""
SELECT customer_id, last_purchase, recency, frequency, monetary
FROM ({RFM_VALUES})
JOIN (SELECT customer_id, max(datetime) AS last_purchase FROM sales_transactions GROUP BY ALL)
USING (customer_id)
"""

SALE_QUALITY_COUNTS = """
SELECT load_date, count(*) AS sales_rows,
       count(s.product_id) - count(p.product_id) AS unknown_product_rows,
       count(s.store_id) - count(t.store_id) AS unknown_store_rows,
       count(s.customer_id) - count(c.customer_id) AS unknown_customer_rows,
       count(*) FILTER (datetime::DATE < start_date OR datetime::DATE > end_date)
       AS promo_date_rows,
       count(*) FILTER (load_date > datetime::DATE + 1) AS late_rows
FROM sales_transactions s
LEFT JOIN product_master p ON p.product_id = s.product_id
LEFT JOIN store_master t ON t.store_id = s.store_id
LEFT JOIN customer_master c ON c.customer_id = s.customer_id
LEFT JOIN promotion_master m ON m.promotion_id = s.promotion_id AND m.product_id = s.product_id
GROUP BY load_date
"""

PAIR_SCORES = f"""
WITH discounts AS (
    SELECT request_id, coalesce(max(discount), 0) AS discount
    FROM score_requests r
    LEFT JOIN promotion_master m
           ON m.product_id = r.product_id AND requested_at::DATE BETWEEN start_date AND end_date
    GROUP BY request_id
)
SELECT * FROM ({SCORED_REQUESTS}) JOIN discounts USING (request_id)
"""
