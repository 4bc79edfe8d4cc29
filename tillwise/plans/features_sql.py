"""DuckDB SQL equivalents of the queries in `tillwise.plans.features`."""

from tillwise.plans import shared_sql
from tillwise.plans.shared_sql import DEMAND_PANEL, PRODUCTS_WITH_ATTRIBUTES, SALES_DAYS

_SERIES_WINDOW = "PARTITION BY product_id, store_id ORDER BY date"
_CATEGORIES = ("category", "subcategory", "price_tier", "store_type", "region")

_FEATURES_BY_NAME = """
category cost_price day_of_month day_of_week day_of_week_cos day_of_week_sin days_into_promo
days_until_nearest_expiry days_until_promo_end has_expiring_stock_14d has_expiring_stock_7d
is_month_end is_month_start is_on_promo is_perishable is_weekend lag_1 lag_14 lag_28 lag_3 lag_7
month month_cos month_sin price price_tier profit_margin promo_discount quarter region
rolling_max_14 rolling_max_28 rolling_max_7 rolling_mean_14 rolling_mean_28 rolling_mean_7
rolling_min_14 rolling_min_28 rolling_min_7 rolling_std_14 rolling_std_28 rolling_std_7
size_sqm store_type subcategory week_of_year year
""".split()


def _cyclical_encoding(trig_function: str, cycle_fraction: str) -> str:
    value = f"{trig_function}(2 * pi() * {cycle_fraction})"
    return f"if(abs({value}) <= 1e-12, 0, {value})"


def _rolling_stats(days: int) -> str:
    window_sql = f"(daily_qty) OVER ({_SERIES_WINDOW} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"
    return f"""
    avg{window_sql} AS rolling_mean_{days}, coalesce(stddev_samp{window_sql}, 0) AS rolling_std_{days},
    max{window_sql} AS rolling_max_{days}, min{window_sql} AS rolling_min_{days}
    """


def _category_index(name: str) -> str:
    """Return SQL for a category's index among the training values in ``marked`` (-1 if unseen)."""
    value = f"coalesce({name}, 'nan')"
    training_values = (
        f"(SELECT list_sort(list(DISTINCT {value})) FROM marked WHERE is_test = 0)"
    )
    return f"(coalesce(list_position({training_values}, {value}), 0) - 1)::INT"


def _numeric_feature(name: str) -> str:
    return f"{_category_index(name) if name in _CATEGORIES else name}::DOUBLE"


DAILY_DEMAND = shared_sql.DAILY_DEMAND

DAILY_DEMAND_PANEL = f"""
SELECT panel.*, category, subcategory, price, cost_price, profit_margin, is_perishable, price_tier,
       store_type, region, size_sqm
FROM ({DEMAND_PANEL}) panel
LEFT JOIN ({PRODUCTS_WITH_ATTRIBUTES}) USING (product_id)
LEFT JOIN store_master USING (store_id)
"""

CALENDAR_FEATURES = f"""
SELECT date, (isodow(date) - 1)::INT AS day_of_week, day(date)::INT AS day_of_month,
       weekofyear(date)::INT AS week_of_year, month(date)::INT AS month,
       quarter(date)::INT AS quarter, year(date)::INT AS year,
       (isodow(date) >= 6)::INT AS is_weekend, (day(date) = 1)::INT AS is_month_start,
       (day(date + 1) = 1)::INT AS is_month_end,
       {_cyclical_encoding("sin", "day_of_week / 7")} AS day_of_week_sin,
       {_cyclical_encoding("cos", "day_of_week / 7")} AS day_of_week_cos,
       {_cyclical_encoding("sin", "(month(date) - 1) / 12")} AS month_sin,
       {_cyclical_encoding("cos", "(month(date) - 1) / 12")} AS month_cos
FROM ({SALES_DAYS})
"""

LAG_FEATURES = f"""
SELECT *, lag(daily_qty, 1) OVER series AS lag_1, lag(daily_qty, 3) OVER series AS lag_3,
       lag(daily_qty, 7) OVER series AS lag_7, lag(daily_qty, 14) OVER series AS lag_14,
       lag(daily_qty, 28) OVER series AS lag_28
FROM ({DEMAND_PANEL})
WINDOW series AS ({_SERIES_WINDOW})
"""

ROLLING_FEATURES = f"SELECT *, {_rolling_stats(7)}, {_rolling_stats(14)}, {_rolling_stats(28)} FROM ({DEMAND_PANEL})"

PROMOTION_FEATURES = f"""
SELECT p.product_id, store_id, date, (count(promotion_id) > 0)::INT AS is_on_promo,
       coalesce(max(discount), 0) AS promo_discount,
       coalesce(max(date - start_date), 0)::INT AS days_into_promo,
       coalesce(min(end_date - date), 0)::INT AS days_until_promo_end
FROM ({DEMAND_PANEL}) p
LEFT JOIN promotion_master m ON m.product_id = p.product_id AND date BETWEEN start_date AND end_date
GROUP BY ALL
"""


def _expiry_features(batch_predicate: str) -> str:
    return f"""
    WITH nearest AS (
        SELECT p.product_id, p.store_id, date,
               coalesce(min(expire_date - date), -1)::INT AS days_until_nearest_expiry
        FROM ({DEMAND_PANEL}) p
        LEFT JOIN (SELECT product_id, store_id, transfer_date, expire_date
                   FROM purchase_orders JOIN stock_movements USING (po_id)) b
               ON b.product_id = p.product_id AND b.store_id = p.store_id AND {batch_predicate}
        GROUP BY ALL
    )
    SELECT *, (days_until_nearest_expiry BETWEEN 0 AND 7)::INT AS has_expiring_stock_7d,
           (days_until_nearest_expiry BETWEEN 0 AND 14)::INT AS has_expiring_stock_14d
    FROM nearest
    """


EXPIRY_FEATURES = _expiry_features("date <= expire_date")

EXPIRY_FEATURES_DELIVERED = _expiry_features(
    "date BETWEEN transfer_date AND expire_date"
)

DEMAND_FEATURES = f"""
SELECT *
FROM ({DAILY_DEMAND_PANEL})
JOIN ({CALENDAR_FEATURES}) USING (date)
JOIN ({LAG_FEATURES}) USING (product_id, store_id, date, daily_qty)
JOIN ({ROLLING_FEATURES}) USING (product_id, store_id, date, daily_qty)
JOIN ({PROMOTION_FEATURES}) USING (product_id, store_id, date)
JOIN ({EXPIRY_FEATURES}) USING (product_id, store_id, date)
WHERE date >= (SELECT min(date) + 28 FROM ({DAILY_DEMAND}))
"""

DEMAND_TIME_SPLIT = f"""
WITH periods AS (
    SELECT *, CASE WHEN date < min(date) OVER () + 28 THEN 'warmup'
                   WHEN date > max(date) OVER () - 60 THEN 'test' END AS period
    FROM ({DEMAND_PANEL})
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY period) AS size,
           row_number() OVER (PARTITION BY period
                              ORDER BY date DESC, product_id DESC, store_id DESC) AS from_end
    FROM periods
)
SELECT product_id, store_id, date, daily_qty,
       coalesce(period, if(from_end <= greatest(size // 10, 1), 'validation', 'train')) AS split
FROM counted
"""

ENCODE_CATEGORICALS = f"""
WITH marked AS (
    SELECT *, (date > max(date) OVER () - 60)::INT AS is_test
    FROM ({DAILY_DEMAND})
    LEFT JOIN ({PRODUCTS_WITH_ATTRIBUTES}) USING (product_id)
    LEFT JOIN store_master USING (store_id)
)
SELECT product_id, store_id, date, is_test,
       {", ".join(f"{_category_index(name)} AS {name}_code" for name in _CATEGORIES)}
FROM marked
"""

DEMAND_MODEL_MATRIX = f"""
WITH marked AS MATERIALIZED (
    SELECT *, (date > max(date) OVER () - 60)::INT AS is_test FROM ({DEMAND_FEATURES})
)
SELECT product_id, store_id, date, daily_qty, is_test,
       [{", ".join(map(_numeric_feature, _FEATURES_BY_NAME))}] AS features
FROM marked
"""

LATEST_FEATURE_SNAPSHOT = (
    f"SELECT * FROM ({DEMAND_FEATURES}) QUALIFY date = max(date) OVER ()"
)

FORECAST_HORIZON_INPUTS = f"""
WITH carried AS (
    SELECT *, date + unnest(range(1, 15))::INT AS forecast_date FROM ({LATEST_FEATURE_SNAPSHOT})
)
SELECT product_id, store_id, forecast_date, date AS snapshot_date,
       * EXCLUDE (product_id, store_id, forecast_date, date, daily_qty)
         REPLACE ((isodow(forecast_date) - 1)::INT AS day_of_week,
                  day(forecast_date)::INT AS day_of_month,
                  month(forecast_date)::INT AS month,
                  (isodow(forecast_date) >= 6)::INT AS is_weekend)
FROM carried
"""
