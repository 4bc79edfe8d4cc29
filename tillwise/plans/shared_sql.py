"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def to_cents(amount: str) -> str:
    """Return a SQL expression that converts a monetary amount to integer cents."""
    return f"({amount}::DECIMAL(18, 2) * 100)::HUGEINT"


def round_half_even(numerator: str, denominator: str) -> str:
    """Return a SQL expression that rounds a ratio half to even using integer arithmetic."""
    quotient = f"(abs({numerator}) // nullif({denominator}, 0))"
    twice_remainder = f"2 * (abs({numerator}) % nullif({denominator}, 0))"
    round_up = f"({twice_remainder} + {quotient} % 2 > {denominator})::INT"
    return f"(sign({numerator}) * ({quotient} + {round_up}))"


LAST_SALE_DATE = "(SELECT max(datetime)::DATE FROM sales_transactions)"

SALE_CENTS = f"({to_cents('price')} * qty)"

COST_CENTS = round_half_even(
    f"{to_cents('price')} * (10000 - (profit_margin::DECIMAL(12, 4) * 10000)::BIGINT)",
    "10000",
)

PRODUCTS_WITH_ATTRIBUTES = f"""
SELECT *,
       {COST_CENTS} / 100 AS cost_price,
       (shelf_life_days <= 30)::INT AS is_perishable,
       CASE WHEN price < 50 THEN 'budget' WHEN price < 200 THEN 'mid'
            WHEN price IS NOT NULL THEN 'premium' END AS price_tier
FROM product_master
"""

DAILY_DEMAND = """
SELECT product_id, store_id, datetime::DATE AS date, coalesce(sum(qty), 0)::BIGINT AS daily_qty
FROM sales_transactions
WHERE product_id IS NOT NULL
GROUP BY ALL
"""

DEMAND_PANEL = f"""
WITH daily AS ({DAILY_DEMAND}),
     days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
              FROM daily),
     grid AS (SELECT * FROM (SELECT DISTINCT product_id, store_id FROM daily), days)
SELECT product_id, store_id, date, coalesce(daily_qty, 0) AS daily_qty
FROM grid LEFT JOIN daily USING (product_id, store_id, date)
"""

SALES_DAYS = """
SELECT unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))::DATE
       AS date
FROM sales_transactions
"""
