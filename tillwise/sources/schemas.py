"""Explicit schemas for all input tables. Schemas are never inferred from the data."""

from collections.abc import Collection

RETAIL_SCHEMAS = {
    "product_master": (
        "product_id string, product_name string, price double, profit_margin double, "
        "category string, subcategory string, brand string, shelf_life_days int"
    ),
    "store_master": (
        "store_id string, store_name string, store_type string, region string, "
        "province string, size_sqm int, open_date date"
    ),
    "customer_master": (
        "customer_id string, customer_name string, gender string, age_group string, "
        "membership_tier string, registration_date date, preferred_store_id string"
    ),
    "warehouse_master": (
        "warehouse_id string, warehouse_name string, warehouse_type string, region string, "
        "capacity_units int"
    ),
    "promotion_master": (
        "promotion_id string, promotion_type string, discount int, product_id string, "
        "start_date date, end_date date"
    ),
    "purchase_orders": (
        "po_id string, warehouse_id string, product_id string, po_price_per_unit double, "
        "unit string, manufacturing_date date, po_date date, arrival_date date, "
        "expire_date date, qty int"
    ),
    "stock_movements": (
        "stock_movement_id string, po_id string, receive_date date, transfer_date date, "
        "store_id string, warehouse_id string, qty int"
    ),
    "sales_transactions": (
        "transaction_id string, datetime timestamp_ntz, product_id string, price double, "
        "qty int, customer_id string, promotion_id string, store_id string, po_id string, "
        "load_date date"
    ),
}

SCHEMAS = {
    **RETAIL_SCHEMAS,
    "sales_csv_lines": "file_name string, line_no bigint, line string",
    "customer_factors": "customer_id string, features array<double>",
    "product_factors": "product_id string, features array<double>",
    "score_requests": (
        "request_id bigint, requested_at timestamp_ntz, customer_id string, product_id string"
    ),
}

# Sale columns, in the order they appear in a till export.
SALE_COLUMNS = (
    "transaction_id",
    "datetime",
    "product_id",
    "price",
    "qty",
    "customer_id",
    "promotion_id",
    "store_id",
    "po_id",
)

# Only the incremental jobs use load_date, so input files may omit it.
OPTIONAL_COLUMNS = frozenset({"load_date"})

# Tables with free-text columns, whose values may span multiple lines in a CSV file.
FREE_TEXT_TABLES = frozenset(
    {
        "product_master",
        "store_master",
        "customer_master",
        "warehouse_master",
        "sales_csv_lines",
    }
)


def require_columns(
    path: str, expected: Collection[str], actual: Collection[str]
) -> None:
    """Raise ``ValueError`` if a file is missing any expected column that is not optional."""
    if missing := [
        name for name in expected if name not in {*actual, *OPTIONAL_COLUMNS}
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
