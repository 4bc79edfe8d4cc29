"""DuckDB reference queries for `tillwise.plans.preparation`."""

from tillwise.plans.shared_sql import (
    LAST_SALE_DATE,
    PRODUCTS_WITH_ATTRIBUTES,
    to_cents,
    round_half_even,
)

PRODUCT_ATTRIBUTES = f"""
SELECT product_id, cost_price, is_perishable, price_tier FROM ({PRODUCTS_WITH_ATTRIBUTES})
"""

TAXONOMY_PATHS = """
SELECT 'product' AS entity, product_id AS entity_id,
       concat_ws(' > ', category, subcategory, brand) AS path
FROM product_master
UNION ALL
SELECT 'store', store_id, concat_ws(' > ', region, store_type, size_sqm || 'sqm')
FROM store_master
UNION ALL
SELECT 'customer', customer_id, concat_ws(' > ', gender, age_group, membership_tier)
FROM customer_master
UNION ALL
SELECT 'warehouse', warehouse_id, concat_ws(' > ', region, warehouse_type, 'cap:' || capacity_units)
FROM warehouse_master
"""

SALE_PRICING = f"""
WITH priced AS (
    SELECT s.transaction_id, s.product_id, s.qty, s.price AS charged_price,
           coalesce(m.discount, 0) AS discount_pct,
           {round_half_even(to_cents("p.price") + " * (100 - discount_pct)", "100")} AS unit_cents
    FROM sales_transactions s
    LEFT JOIN product_master p ON p.product_id = s.product_id
    LEFT JOIN promotion_master m ON m.promotion_id = s.promotion_id AND m.product_id = s.product_id
)
SELECT * EXCLUDE (unit_cents),
       unit_cents / 100 AS unit_price, unit_cents * qty / 100 AS total_amount
FROM priced
"""

SALE_TIME_ATTRIBUTES = """
SELECT transaction_id, datetime, dayname(datetime) AS day_of_week,
       hour(datetime)::INT AS hour_of_day, (isodow(datetime) >= 6)::INT AS is_weekend,
       month(datetime)::INT AS month
FROM sales_transactions
"""

PO_COST_AND_EXPIRY = f"""
SELECT po_id, product_id, {to_cents("po_price_per_unit")} * qty / 100 AS po_price_total,
       manufacturing_date + shelf_life_days AS nominal_expire_date
FROM purchase_orders LEFT JOIN product_master USING (product_id)
"""

CLAMP_DATES = f"""
SELECT 'promotion_end' AS kind, promotion_id AS record_id, product_id, end_date AS original_date,
       if(end_date > {LAST_SALE_DATE}, {LAST_SALE_DATE}, end_date) AS clamped_date
FROM promotion_master
UNION ALL
SELECT 'po_arrival', po_id, product_id, arrival_date,
       if(arrival_date > expire_date, expire_date, arrival_date)
FROM purchase_orders
UNION ALL
SELECT 'stock_transfer', stock_movement_id, product_id, transfer_date,
       CASE WHEN transfer_date > expire_date THEN greatest(expire_date - 1, receive_date)
            WHEN transfer_date IS NOT NULL THEN greatest(transfer_date, receive_date) END
FROM (SELECT DISTINCT * FROM stock_movements) LEFT JOIN purchase_orders USING (po_id)
"""

STORE_BATCHES = """
SELECT DISTINCT stock_movement_id, po_id, product_id, store_id,
       transfer_date AS available_from, expire_date AS available_until, m.qty
FROM stock_movements m JOIN purchase_orders USING (po_id)
"""

ATTRIBUTE_PROMOTIONS = """
SELECT s.transaction_id, s.datetime, s.product_id, m.promotion_id AS attributed_promotion_id,
       coalesce(m.discount, 0) AS discount_pct
FROM (SELECT *, row_number() OVER () AS sale FROM sales_transactions) s
LEFT JOIN promotion_master m
       ON m.product_id = s.product_id AND s.datetime::DATE BETWEEN m.start_date AND m.end_date
QUALIFY row_number() OVER (PARTITION BY sale ORDER BY discount_pct DESC, m.promotion_id) = 1
"""

OPEN_PROMOTIONS = f"""
SELECT promotion_id, product_id, promotion_type, discount, start_date, end_date,
       {LAST_SALE_DATE} AS reference_date
FROM promotion_master
WHERE end_date >= {LAST_SALE_DATE}
"""
