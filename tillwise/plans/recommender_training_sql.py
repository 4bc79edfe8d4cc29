"""DuckDB reference queries for the exact results of `tillwise.plans.recommender_training`."""

PAIR_TOTALS = """
SELECT customer_id, product_id, coalesce(sum(qty), 0)::BIGINT AS total_qty,
       min(datetime)::DATE AS first_sale_date
FROM sales_transactions
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""

INTERACTIONS = f"""
SELECT customer_id, product_id, total_qty, ln(1 + total_qty) AS interaction
FROM ({PAIR_TOTALS})
WHERE total_qty > 0
"""

INTERACTION_STATS = f"""
SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       count(*) FILTER (total_qty > 0) AS positive_cells,
       100 * positive_cells / greatest(customers * products, 1) AS density_pct,
       1 - density_pct / 100 AS sparsity
FROM ({PAIR_TOTALS})
"""

CUSTOMER_PRODUCT_MATRIX = f"""
WITH totals AS ({PAIR_TOTALS}),
     grid AS (SELECT * FROM (SELECT DISTINCT customer_id FROM totals),
                            (SELECT DISTINCT product_id FROM totals))
SELECT customer_id, list(coalesce(total_qty, 0) ORDER BY product_id) AS quantities
FROM grid LEFT JOIN totals USING (customer_id, product_id)
GROUP BY customer_id
"""

DENSE_IDS = f"""
WITH totals AS ({PAIR_TOTALS}),
     ids(side, entity_id) AS (SELECT 'customer', customer_id FROM totals
                              UNION SELECT 'product', product_id FROM totals)
SELECT *, row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1 AS idx FROM ids
"""
