"""DuckDB SQL equivalents of the model-independent queries in `tillwise.plans.forecasting`."""

from tillwise.plans.features_sql import LAG_FEATURES, ROLLING_FEATURES
from tillwise.plans.shared_sql import (
    DAILY_DEMAND,
    DEMAND_PANEL,
    LAST_SALE_DATE,
    PRODUCTS_WITH_ATTRIBUTES,
)


def _metrics(predictor: str) -> str:
    return f"""
    SELECT '{predictor}' AS predictor, count(*) AS test_rows, sqrt(avg(error * error)) AS rmse,
           avg(abs(error)) AS mae, 100 * avg(abs(error / nullif(daily_qty, 0))) AS mape,
           100 * sum(abs(error)) / nullif(sum(abs(daily_qty)), 0) AS wmape,
           CASE WHEN var_pop(daily_qty) > 0 THEN 1 - avg(error * error) / var_pop(daily_qty)
                ELSE (max(abs(error)) = 0)::DOUBLE END AS r2
    FROM (SELECT daily_qty, daily_qty::DOUBLE - {predictor} AS error FROM test)
    """


TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY sum(daily_qty) DESC, product_id))::INT AS product_rank,
       product_id, sum(daily_qty)::BIGINT AS total_qty
FROM (FROM ({DAILY_DEMAND}) QUALIFY date > max(date) OVER () - 60)
GROUP BY product_id
QUALIFY product_rank <= 5
"""

BASELINE_FORECAST_METRICS = f"""
WITH test AS MATERIALIZED (
    SELECT *
    FROM ({LAG_FEATURES}) JOIN ({ROLLING_FEATURES}) USING (product_id, store_id, date, daily_qty)
    QUALIFY date > max(date) OVER () - 60 AND date >= min(date) OVER () + 28
)
{" UNION ALL ".join(map(_metrics, ("lag_1", "lag_7", "rolling_mean_7", "rolling_mean_28")))}
"""

BASELINE_DEMAND_FORECAST = f"""
WITH recent AS (
    SELECT *, max(date) OVER () AS last_date FROM ({DEMAND_PANEL}) QUALIFY date > last_date - 28
), spread AS (
    SELECT *, last_date + unnest(range(1, 15))::INT AS forecast_date FROM recent
), predicted AS (
    SELECT product_id, store_id, forecast_date,
           greatest(sum(if(isodow(date) = isodow(forecast_date), daily_qty, 0)), 0) / 4
           AS predicted_qty
    FROM spread
    GROUP BY ALL
)
SELECT *, (predicted_qty >= (SELECT greatest(quantile_cont(predicted_qty, 0.9), 0.05)
                             FROM predicted))::INT AS high_demand_flag
FROM predicted
"""

# The saved-model evaluation columns that do not depend on the model's predictions.
WEEKLY_BASELINE_ERRORS = f"""
WITH categories AS MATERIALIZED (
    SELECT product_id, store_id, attribute, coalesce(value, 'nan') AS value, trained
    FROM (
        SELECT product_id, store_id, category, subcategory, price_tier, store_type, region,
               min(date) <= {LAST_SALE_DATE} - 60 AS trained
        FROM ({DAILY_DEMAND})
        LEFT JOIN ({PRODUCTS_WITH_ATTRIBUTES}) USING (product_id)
        LEFT JOIN store_master USING (store_id)
        GROUP BY ALL
    ) UNPIVOT INCLUDE NULLS
      (value FOR attribute IN (category, subcategory, price_tier, store_type, region))
), pairs AS (
    SELECT product_id, store_id, NOT bool_and(seen) AS unseen
    FROM (SELECT *, bool_or(trained) OVER (PARTITION BY attribute, value) AS seen FROM categories)
    GROUP BY ALL
), days AS (
    SELECT *, (date - max(date) OVER () + 59) // 7 + 1 AS number,
           daily_qty - avg(daily_qty) OVER (PARTITION BY product_id, store_id ORDER BY date
                                            ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS error
    FROM ({DEMAND_PANEL}) JOIN pairs USING (product_id, store_id)
    QUALIFY date > max(date) OVER () - 60
)
SELECT coalesce(number, 0)::INT AS week, count(*) AS test_rows,
       count(*) FILTER (unseen) AS unseen_rows, sum(daily_qty)::BIGINT AS actual_qty,
       sqrt(avg(error * error)) AS baseline_rmse
FROM days
GROUP BY ROLLUP (number)
"""
