"""DuckDB reference queries for the exact results of `tillwise.plans.recommender_scoring`."""

from tillwise.plans.customers_sql import CUSTOMER_SEGMENTS
from tillwise.plans.preparation_sql import OPEN_PROMOTIONS
from tillwise.plans.recommender_training_sql import INTERACTIONS, PAIR_TOTALS
from tillwise.plans.shared_sql import LAST_SALE_DATE

SCORED_REQUESTS = """
SELECT request_id, customer_id, product_id,
       coalesce(list_dot_product(c.features, p.features), 0) AS predicted_score
FROM score_requests
LEFT JOIN customer_factors c USING (customer_id)
LEFT JOIN product_factors p USING (product_id)
"""

SAVED_MODEL_LOSS = f"""
WITH errors AS (
    SELECT interaction - list_dot_product(c.features, p.features) AS error
    FROM ({INTERACTIONS})
    LEFT JOIN customer_factors c USING (customer_id)
    LEFT JOIN product_factors p USING (product_id)
)
SELECT count(*) AS observed_pairs, count(error) AS scored_pairs, avg(error * error) AS mse
FROM errors
"""

SCORE_ALL_PAIRS = """
SELECT customer_id, product_id, list_dot_product(c.features, p.features) AS score
FROM customer_factors c, product_factors p
"""

SCORE_HISTOGRAM = f"""
WITH scores AS MATERIALIZED (SELECT score FROM ({SCORE_ALL_PAIRS})),
     extent AS (SELECT if(min(score) = max(score), 0.5, 0) AS pad,
                       min(score) - pad AS low, max(score) + pad AS high
                FROM scores HAVING count(*) > 0),
     counts AS (SELECT least(floor((score - low) * 60 / (high - low)) + 1, 60)::INT AS bin,
                       count(*) AS pair_count
                FROM scores, extent GROUP BY ALL)
SELECT bin, low + (bin - 1) * (high - low) / 60 AS lower_edge,
       low + bin * (high - low) / 60 AS upper_edge, coalesce(pair_count, 0) AS pair_count
FROM (SELECT *, unnest(range(1, 61))::INT AS bin FROM extent) LEFT JOIN counts USING (bin)
"""


def _top_five(scores_sql: str, excluded_pairs_sql: str) -> str:
    return f"""
    SELECT customer_id,
           (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT
           AS rank,
           product_id, score AS raw_score
    FROM ({scores_sql}) ANTI JOIN ({excluded_pairs_sql}) USING (customer_id, product_id)
    QUALIFY rank <= 5
    """


def _ranking_metrics(scores_sql: str) -> str:
    return f"""
    WITH bought AS (SELECT *, first_sale_date > {LAST_SALE_DATE} - 60 AS is_new
                    FROM ({PAIR_TOTALS}) WHERE total_qty > 0),
         earlier AS (FROM bought WHERE NOT is_new),
         scores AS ({scores_sql}),
         tested AS (SELECT customer_id, count(*) AS relevant
                    FROM bought SEMI JOIN customer_factors USING (customer_id)
                    WHERE is_new GROUP BY ALL),
         lists AS (SELECT *
                   FROM tested
                   LEFT JOIN ({_top_five("FROM scores", "FROM earlier")}) USING (customer_id)
                   LEFT JOIN bought USING (customer_id, product_id)),
         judged AS (SELECT customer_id, relevant, count(is_new) AS hits,
                           sum(if(is_new, 1 / log2(rank + 1), 0)) AS gain
                    FROM lists GROUP BY ALL)
    SELECT coalesce(avg(hits / 5), 0) AS precision_at_k,
           coalesce(avg(hits / relevant), 0) AS recall_at_k,
           coalesce(avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(relevant, 5))])), 0)
           AS ndcg_at_k,
           coalesce(avg((hits > 0)::INT), 0) AS hit_rate_at_k,
           (SELECT count(DISTINCT product_id) FROM lists)
           / (SELECT greatest(count(DISTINCT product_id), 1) FROM scores) AS coverage,
           count(*) AS evaluated_users
    FROM judged
    """


RECOMMEND_TOP_K = _top_five(SCORE_ALL_PAIRS, INTERACTIONS)

RECOMMEND_PROMOTIONS = f"""
SELECT customer_id, product_id, promotion_id AS recommended_promotion_id,
       if(promotion_id IS NULL, 0, discount) AS discount, promotion_type AS promo_type,
       1 / rank AS score, product_name
FROM ({RECOMMEND_TOP_K})
LEFT JOIN ({OPEN_PROMOTIONS}) USING (product_id)
LEFT JOIN product_master USING (product_id)
"""

SAVED_MODEL_RANKING_METRICS = _ranking_metrics(SCORE_ALL_PAIRS)

POPULARITY_RANKING_METRICS = _ranking_metrics("""
SELECT customer_id, product_id, score
FROM customer_factors, (SELECT product_id, count(*) AS score FROM earlier GROUP BY ALL)
""")

MARGIN_PROTECTED_OFFERS = f"""
WITH best AS (
    SELECT DISTINCT ON (product_id) product_id, promotion_id AS best_id,
           coalesce(discount, 0) AS best_discount
    FROM ({OPEN_PROMOTIONS})
    ORDER BY product_id, best_discount DESC, best_id
), decided AS (
    SELECT *, if(best_id IS NOT NULL AND segment = 'loyal_full_price', 1, 0) AS withheld
    FROM ({RECOMMEND_TOP_K})
    LEFT JOIN ({CUSTOMER_SEGMENTS}) USING (customer_id)
    LEFT JOIN best USING (product_id)
)
SELECT customer_id, rank, product_id, segment, if(withheld = 1, NULL, best_id) AS promotion_id,
       if(withheld = 1, 0, coalesce(best_discount, 0)) AS discount, withheld
FROM decided
"""

CAMPAIGN_AUDIENCE = f"""
SELECT promotion_id, count(DISTINCT product_id) AS products, count(customer_id) AS offers,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (rank = 1) AS first_choice_customers
FROM ({OPEN_PROMOTIONS}) LEFT JOIN ({RECOMMEND_TOP_K}) USING (product_id)
GROUP BY promotion_id
"""
