"""DuckDB reference queries for `tillwise.plans.loading`."""

from tillwise.sources.schemas import RETAIL_SCHEMAS, SALE_COLUMNS


def _column_profile(table: str, column: str, data_type: str) -> str:
    value = f"nullif({column}, '')" if data_type == "string" else column
    total_chars = (
        f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({value}) AS null_count, count(DISTINCT {value}) AS distinct_count,
           {total_chars}::BIGINT AS total_chars
    FROM {table}
    """


EXPORTED_COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile(table, *column_def.split())
    for table, schema in RETAIL_SCHEMAS.items()
    for column_def in schema.split(",")
)

SALES_CSV_INGEST = rf"""
WITH trimmed AS (
    SELECT file_name, line_no,
           regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r$', '') AS text
    FROM sales_csv_lines
), cut AS (
    SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM trimmed
    WHERE text NOT IN ('', '{",".join(SALE_COLUMNS)}')
), unquoted AS (
    SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM cut
), judged AS (
    SELECT file_name, line_no,
           CASE WHEN len(raw) <> 9 OR array_to_string(raw, ',') <> text THEN 'bad_shape'
                WHEN f[1] IS NULL OR f[2] IS NULL OR f[8] IS NULL THEN 'missing_required'
                WHEN length(f[2]) <> 19
                     OR try_cast(f[2] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM f[2]
                     THEN 'bad_datetime'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9][0-9]?)?')
                     OR NOT regexp_full_match(f[5], '-?[0-9]+(\.0)?')
                     OR (f[5] IS NOT NULL AND try_cast(f[5] AS INT) IS NULL) THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS good
    FROM unquoted
)
SELECT file_name, line_no, status, good[1] AS transaction_id, good[2]::TIMESTAMP AS datetime,
       good[3] AS product_id, good[4]::DOUBLE AS price, good[5]::INT AS qty,
       good[6] AS customer_id, good[7] AS promotion_id, good[8] AS store_id, good[9] AS po_id
FROM judged
"""

LATEST_TRANSACTIONS = """
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS times_seen
FROM sales_transactions
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_date DESC, datetime DESC, product_id DESC NULLS LAST, price DESC NULLS LAST,
             qty DESC NULLS LAST, customer_id DESC NULLS LAST, promotion_id DESC NULLS LAST,
             store_id DESC, po_id DESC NULLS LAST
)
"""

SALES_CSV_UPSERT = f"""
WITH loaded AS (SELECT {", ".join(SALE_COLUMNS)} FROM ({LATEST_TRANSACTIONS})),
     exported AS (
         SELECT {", ".join(SALE_COLUMNS)}
         FROM ({SALES_CSV_INGEST})
         WHERE status = 'ok'
         QUALIFY row_number() OVER (
             PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1
     )
SELECT *, 'kept' AS origin FROM loaded ANTI JOIN exported USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM exported SEMI JOIN loaded USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM exported ANTI JOIN loaded USING (transaction_id)
"""

DAILY_DEMAND_NIGHTLY_MERGE = """
WITH marked AS (
    SELECT *, load_date = (SELECT max(load_date) FROM sales_transactions) AS is_new
    FROM sales_transactions
    WHERE product_id IS NOT NULL
)
SELECT product_id, store_id, datetime::DATE AS date,
       (sum(coalesce(qty, 0)) FILTER (NOT is_new))::BIGINT AS previous_qty,
       sum(coalesce(qty, 0))::BIGINT AS daily_qty,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM marked
GROUP BY product_id, store_id, date
"""
