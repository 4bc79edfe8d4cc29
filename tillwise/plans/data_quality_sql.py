"""DuckDB SQL equivalents of the queries in `tillwise.plans.data_quality`."""

from tillwise.plans.shared_sql import SALE_CENTS

ORPHAN_KEYS = " UNION ALL ".join(f"""
    SELECT '{kind}' AS key_kind, {kind}_id AS key_value, count(*) AS sales_rows,
           min(datetime) AS first_seen, max(datetime) AS last_seen
    FROM sales_transactions ANTI JOIN {kind}_master USING ({kind}_id)
    WHERE {kind}_id IS NOT NULL
    GROUP BY ALL
    """ for kind in ("product", "store", "customer"))

PROMO_WINDOW_VIOLATIONS = """
SELECT s.transaction_id, s.product_id, s.promotion_id, s.datetime::DATE AS sale_date,
       CASE WHEN m.promotion_id IS NULL THEN 'unmatched'
            WHEN sale_date < start_date THEN 'before_start'
            WHEN sale_date > end_date THEN 'after_end' END AS problem,
       CASE problem WHEN 'before_start' THEN start_date - sale_date
                    WHEN 'after_end' THEN sale_date - end_date END::INT AS days_outside
FROM sales_transactions s
LEFT JOIN promotion_master m ON m.promotion_id = s.promotion_id AND m.product_id = s.product_id
WHERE s.promotion_id IS NOT NULL AND problem IS NOT NULL
"""

PO_DATE_ORDER_VIOLATIONS = """
SELECT po_id,
       (manufacturing_date IS NULL OR po_date IS NULL
        OR arrival_date IS NULL OR expire_date IS NULL)::INT AS missing_date,
       if(po_date < manufacturing_date, 1, 0) AS ordered_before_made,
       if(arrival_date < po_date, 1, 0) AS arrived_before_ordered,
       if(expire_date < arrival_date, 1, 0) AS expired_before_arrival
FROM purchase_orders
WHERE (manufacturing_date <= po_date AND po_date <= arrival_date AND arrival_date <= expire_date)
      IS NOT TRUE
"""

SALE_BATCH_VIOLATIONS = """
WITH moved AS (
    SELECT po_id, store_id, min(transfer_date) AS first_transfer FROM stock_movements GROUP BY ALL
)
SELECT s.transaction_id, s.store_id, s.po_id, s.datetime::DATE AS sale_date,
       CASE WHEN o.po_id IS NULL THEN 'unknown_order'
            WHEN o.product_id <> s.product_id THEN 'wrong_product'
            WHEN m.po_id IS NULL THEN 'not_delivered'
            WHEN sale_date < first_transfer THEN 'before_transfer'
            WHEN sale_date > expire_date THEN 'after_expiry' END AS problem
FROM sales_transactions s
LEFT JOIN purchase_orders o ON o.po_id = s.po_id
LEFT JOIN moved m ON m.po_id = s.po_id AND m.store_id = s.store_id
WHERE s.po_id IS NOT NULL AND problem IS NOT NULL
"""

DATA_QUALITY_REPORT = f"""
WITH orphans AS ({ORPHAN_KEYS}),
     checks(check_name, failures, unmatched) AS (
         SELECT 'product_orphans', count(*), 0 FROM orphans WHERE key_kind = 'product'
         UNION ALL SELECT 'store_orphans', count(*), 0 FROM orphans WHERE key_kind = 'store'
         UNION ALL SELECT 'customer_orphans', count(*), 0 FROM orphans WHERE key_kind = 'customer'
         UNION ALL SELECT 'promo_dates', count(days_outside), count(*) - count(days_outside)
                   FROM ({PROMO_WINDOW_VIOLATIONS})
         UNION ALL SELECT 'po_date_order', count(*), 0 FROM ({PO_DATE_ORDER_VIOLATIONS})
     )
SELECT check_name, if(failures = 0, 'PASS', 'FAIL') AS status, failures, unmatched FROM checks
"""

DATASET_SUMMARY = f"""
SELECT (SELECT count(*) FROM product_master) AS product_rows,
       (SELECT count(*) FROM store_master) AS store_rows,
       (SELECT count(*) FROM customer_master) AS customer_rows,
       (SELECT count(*) FROM warehouse_master) AS warehouse_rows,
       (SELECT count(*) FROM promotion_master) AS promotion_rows,
       (SELECT count(*) FROM purchase_orders) AS purchase_order_rows,
       (SELECT count(*) FROM stock_movements) AS stock_movement_rows,
       count(*) AS sales_rows,
       min(datetime)::DATE AS first_sale_date,
       max(datetime)::DATE AS last_sale_date,
       coalesce(sum({SALE_CENTS}), 0) / 100 AS total_revenue,
       sum({SALE_CENTS}) / (100 * count({SALE_CENTS})) AS mean_amount
FROM sales_transactions
"""
