"""DuckDB reference queries for the exact results of `tillwise.plans.trade`."""

from tillwise.plans.preparation_sql import STORE_BATCHES
from tillwise.plans.shared_sql import (
    COST_CENTS,
    DAILY_DEMAND,
    DEMAND_PANEL,
    LAST_SALE_DATE,
    SALE_CENTS,
    SALES_DAYS,
    to_cents,
)

PROMOTION_UPLIFT = f"""
WITH demand AS (
    SELECT product_id, date, coalesce(sum(daily_qty), 0) AS qty
    FROM (SELECT * FROM (SELECT DISTINCT product_id FROM promotion_master), ({SALES_DAYS}))
    LEFT JOIN ({DAILY_DEMAND}) USING (product_id, date)
    GROUP BY ALL
), during AS (
    SELECT promotion_id, m.product_id, count(date)::INT AS promo_days, avg(qty) AS promo_mean_qty
    FROM promotion_master m
    LEFT JOIN demand d ON d.product_id = m.product_id AND date BETWEEN start_date AND end_date
    GROUP BY ALL
), outside AS (
    SELECT d.product_id, count(*) AS free_days, avg(qty) AS baseline_mean_qty
    FROM demand d
    ANTI JOIN promotion_master m
           ON d.product_id = m.product_id AND date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT promotion_id, product_id, promo_days, coalesce(free_days, 0)::INT AS baseline_days,
       promo_mean_qty, baseline_mean_qty,
       if(baseline_mean_qty > 0, promo_mean_qty / baseline_mean_qty, NULL) AS uplift_ratio
FROM during LEFT JOIN outside USING (product_id)
"""

GROSS_PROFIT_BY_MONTH = f"""
SELECT date_trunc('month', datetime)::DATE AS month_start, store_id, category,
       sum(qty)::BIGINT AS units, sum({SALE_CENTS}) / 100 AS revenue,
       coalesce(sum({SALE_CENTS} - cost * qty), 0) / 100 AS gross_profit,
       count(*) - count(cost) AS uncosted_rows
FROM sales_transactions
LEFT JOIN (SELECT product_id, category, {COST_CENTS} AS cost FROM product_master) USING (product_id)
WHERE price IS NOT NULL AND qty IS NOT NULL
GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT store_id, dayname(datetime) AS day_of_week, hour(datetime)::INT AS hour_of_day,
       count(*) AS sales_rows, coalesce(sum(qty), 0)::BIGINT AS units,
       coalesce(sum({SALE_CENTS}), 0) / 100 AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS store_share
FROM sales_transactions
GROUP BY store_id, day_of_week, hour_of_day
"""

BATCH_SELL_THROUGH = f"""
WITH delivered AS (
    SELECT po_id, store_id, coalesce(sum(qty), 0)::BIGINT AS delivered_qty
    FROM ({STORE_BATCHES})
    WHERE store_id IS NOT NULL AND available_from <= {LAST_SALE_DATE}
    GROUP BY ALL
), lots AS (
    SELECT po_id, store_id, product_id, expire_date, delivered_qty, po_price_per_unit,
           (SELECT coalesce(sum(s.qty), 0)::BIGINT FROM sales_transactions s
            WHERE s.po_id = d.po_id AND s.store_id = d.store_id) AS sold_qty,
           if(expire_date < {LAST_SALE_DATE}, 1, 0) AS expired
    FROM delivered d JOIN purchase_orders USING (po_id)
)
SELECT po_id, store_id, product_id, expire_date, delivered_qty, sold_qty,
       greatest(delivered_qty - sold_qty, 0) AS remaining_qty, expired,
       if(expired = 1, remaining_qty * {to_cents("po_price_per_unit")}, 0) / 100 AS waste_cost
FROM lots
"""

DAILY_STOCK_BALANCE = f"""
WITH received AS (
    SELECT p.*, coalesce(sum(qty) FILTER (available_from = date), 0)::BIGINT AS delivered_qty,
           coalesce(sum(qty), 0) AS delivered_so_far
    FROM ({DEMAND_PANEL}) p
    LEFT JOIN ({STORE_BATCHES}) b
           ON b.product_id = p.product_id AND b.store_id = p.store_id AND available_from <= date
    GROUP BY ALL
)
SELECT * EXCLUDE (delivered_so_far),
       (delivered_so_far
        - sum(daily_qty) OVER (PARTITION BY product_id, store_id ORDER BY date))::BIGINT AS balance
FROM received
"""

STOCKOUT_RISK = f"""
WITH rates AS (
    SELECT product_id, store_id,
           greatest(sum(if(date > {LAST_SALE_DATE} - 28, daily_qty, 0)), 0) / 2 AS expected_qty
    FROM ({DAILY_DEMAND})
    GROUP BY product_id, store_id
), stock AS (
    SELECT product_id, store_id, sum(remaining_qty) AS unexpired
    FROM ({BATCH_SELL_THROUGH})
    WHERE expired = 0
    GROUP BY ALL
)
SELECT product_id, store_id, coalesce(unexpired, 0)::BIGINT AS on_hand_qty, expected_qty,
       greatest(expected_qty - on_hand_qty, 0) AS shortfall_qty,
       (shortfall_qty > 0)::INT AS at_risk,
       14 * on_hand_qty / nullif(expected_qty, 0) AS days_of_cover
FROM rates LEFT JOIN stock USING (product_id, store_id)
"""

EXPIRING_STOCK_RISK = f"""
WITH RECURSIVE expiring AS MATERIALIZED (
    SELECT product_id, store_id, expire_date, (expire_date - {LAST_SALE_DATE})::INT AS days_left,
           sum(remaining_qty)::BIGINT AS remaining_qty, coalesce(max(expected_qty), 0) / 14 AS rate,
           row_number() OVER (PARTITION BY product_id, store_id ORDER BY expire_date) AS turn
    FROM ({BATCH_SELL_THROUGH}) LEFT JOIN ({STOCKOUT_RISK}) USING (product_id, store_id)
    WHERE product_id IS NOT NULL AND remaining_qty > 0
      AND expire_date - {LAST_SALE_DATE} BETWEEN 0 AND 14
    GROUP BY product_id, store_id, expire_date
), sold AS (
    SELECT *, 0::DOUBLE AS sold_before, least(remaining_qty, rate * days_left) AS sold_after
    FROM expiring WHERE turn = 1
    UNION ALL
    SELECT e.*, sold_after, least(sold_after + e.remaining_qty, e.rate * e.days_left)
    FROM expiring e
    JOIN sold s ON s.product_id = e.product_id AND s.store_id = e.store_id AND s.turn = e.turn - 1
)
SELECT product_id, store_id, expire_date, days_left, remaining_qty,
       remaining_qty - (sold_after - sold_before) AS surplus_qty
FROM sold
"""

BASKET_AFFINITY = """
WITH items AS MATERIALIZED (
    SELECT (customer_id, store_id, datetime::DATE) AS basket, product_id
    FROM sales_transactions
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(qty) > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding,
           (SELECT count(DISTINCT basket) FROM items) AS baskets
    FROM items
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_baskets,
       count(*) / a.baskets AS support, count(*) / a.holding AS confidence,
       count(*) * a.baskets / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, a.holding, b.holding
"""

# Allocate per unit: join each product's n-th required unit to its n-th available unit.
STORE_REPLENISHMENT = f"""
WITH needed AS (
    SELECT product_id, store_id,
           row_number() OVER (PARTITION BY product_id ORDER BY days_of_cover, store_id) AS turn
    FROM (SELECT *, unnest(range(ceil(shortfall_qty)::BIGINT)) FROM ({STOCKOUT_RISK}))
), lots AS (
    SELECT *, coalesce(qty, 0) - (
        SELECT coalesce(sum(m.qty), 0) FROM (SELECT DISTINCT * FROM stock_movements) m
        WHERE m.po_id = o.po_id AND transfer_date <= {LAST_SALE_DATE}) AS free_qty
    FROM purchase_orders o
    WHERE arrival_date <= {LAST_SALE_DATE} AND expire_date > {LAST_SALE_DATE}
), free AS (
    SELECT product_id, po_id, warehouse_id, expire_date,
           row_number() OVER (PARTITION BY product_id ORDER BY expire_date, po_id) AS turn
    FROM (SELECT *, unnest(range(free_qty::BIGINT)) FROM lots)
)
SELECT product_id, store_id, po_id, if(po_id IS NULL, 'reorder', 'transfer') AS action,
       warehouse_id, expire_date, count(*) AS qty
FROM needed LEFT JOIN free USING (product_id, turn)
GROUP BY ALL
"""

# For each product-store pair, check every batch on every date from the first sale to the last.
STOCKOUT_LOST_SALES = f"""
WITH days AS MATERIALIZED (
    SELECT p.*
    FROM ({DEMAND_PANEL}) p
    JOIN (SELECT product_id, store_id, min(date) AS first_sale, max(date) AS last_sale
          FROM ({DAILY_DEMAND}) GROUP BY ALL) USING (product_id, store_id)
    WHERE date BETWEEN first_sale AND last_sale
), delivered AS (
    SELECT product_id, store_id, date, po_id, coalesce(sum(qty), 0) AS units
    FROM days JOIN ({STORE_BATCHES}) USING (product_id, store_id)
    WHERE date BETWEEN available_from AND coalesce(available_until, date)
    GROUP BY ALL
), stocked AS MATERIALIZED (
    FROM days SEMI JOIN (
        FROM delivered d
        WHERE units > (SELECT coalesce(sum(s.qty), 0) FROM sales_transactions s
                       WHERE s.po_id = d.po_id AND s.store_id = d.store_id
                         AND s.datetime::DATE < d.date)
    ) USING (product_id, store_id, date)
), spells AS (
    SELECT product_id, store_id, min(date) AS start_date, max(date) AS end_date,
           count(*)::INT AS days, sum(daily_qty)::BIGINT AS sold_qty
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY date) AS turn
          FROM days ANTI JOIN stocked USING (product_id, store_id, date))
    GROUP BY product_id, store_id, date - turn::INT
), usual AS (
    SELECT product_id, store_id, sum(daily_qty) AS units, count(*) AS dates
    FROM stocked GROUP BY ALL
)
SELECT spells.*, units / dates AS usual_daily_qty,
       greatest(days * units - sold_qty * dates, 0) / dates AS lost_qty,
       lost_qty * price AS lost_revenue
FROM spells
LEFT JOIN usual USING (product_id, store_id)
LEFT JOIN product_master USING (product_id)
"""
