"""Small retail test dataset of edge cases. All data, including malformed POS lines, is synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.sources.schemas import SALE_COLUMNS, SCHEMAS

FIRST_DAY = dt.date(2024, 1, 1)
SALES_DAYS = 130
POS_HEADER = ",".join(SALE_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def day(number: int) -> dt.date:
    """Return the date for a day number in the sales history, where day 1 is January 1."""
    return FIRST_DAY + dt.timedelta(number - 1)


def timestamp_at(number: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day(number), dt.time(hour, minute))


def make_sale(transaction_id: str, sold_at: dt.datetime, **overrides) -> tuple:
    """Build a sales row, defaulting to one unit of p1 at s1, loaded the next day."""
    row = {
        "product_id": "p1",
        "price": 10.0,
        "qty": 1,
        "customer_id": "c1",
        "promotion_id": None,
        "store_id": "s1",
        "po_id": None,
        "load_date": sold_at.date() + dt.timedelta(1),
    }
    assert set(overrides) <= set(row)
    return (transaction_id, sold_at, *(row | overrides).values())


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    column_defs = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in column_defs])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all 12 tables with nulls, duplicates, ties, half cents, special characters and out-of-order dates."""
    rng = random.Random(7)
    customers = [f"c{number}" for number in range(1, 25)]
    # The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
    products = [f"p{number}" for number in range(1, 10)] + [
        "P1",
        "p1 ",
        "",
        "p～",
        "p😀",
    ]
    orders, movements = _generate_orders_and_movements(rng, products)
    sales = _generate_sales(rng, products, customers)
    return {
        "product_master": [
            ("p1", 'Rice, "best"\r\n5 kg', 0.05, 0.5, "food", "rice", " Acme ", 30),
            ("p2", "back\\slash\\", 49.99, 0.3333, "Food", "", "ยี่ห้อ", 31),
            ("p3", "#first\rline", 50.0, 0.0001, "café", "nan", None, None),
            ("p4", "", 200.0, None, "cafe\u0301", None, None, 0),
            ("p5", None, None, 0.25, None, None, None, 400),
            ("p6", '"', 0.15, 0.5, " ", "😀", "\\", 7),
            ("p7", "\ufeffmarked\n", 199.99, 0.125, "food", "～", "null", 90),
            ("late", "\ttabbed ", 12.5, 0.2, "seasonal", "new", "x", 14),
        ],
        "store_master": [
            ("s1", "Main\nStreet", "minimart", "north", "a", 120, day(-400)),
            ("s2", "สาขา 2", "", None, None, None, None),
            ("idle", None, None, None, None, None, day(500)),
        ],
        "customer_master": [
            (
                customer_id,
                f"{customer_id}, Jr.",
                rng.choice(["F", None]),
                "26-35",
                tier,
                day(-9),
                "s1",
            )
            for customer_id, tier in zip(
                [*customers[:20], "never"], ["gold", "", " Gold", None] * 6
            )
        ],
        "warehouse_master": [
            ("w1", "Depot", "central", "north", 500),
            ("w2", *[None] * 4),
        ],
        "promotion_master": [
            ("a", "percentage_off", 10, "p1", day(2), day(40)),
            ("b", "bundle", 30, "p1", day(30), day(35)),
            ("B", None, 30, "p1", day(33), day(SALES_DAYS)),
            ("a", "percentage_off", 50, "p6", day(-300), dt.date(9999, 12, 31)),
            ("c", "clearance", None, "p2", day(100), day(SALES_DAYS + 3)),
            ("d", "clearance", 0, "p2", day(110), day(SALES_DAYS + 9)),
            ("e", "bundle", 20, "p3", day(60), day(50)),
            ("f", "bundle", 25, "p4", None, day(SALES_DAYS + 1)),
            ("g", "bundle", 25, "p4", day(20), None),
            ("h", "buy_x_get_y", 33, "p7", day(SALES_DAYS + 5), day(SALES_DAYS + 8)),
            ("i", "bundle", 15, "unsold", day(1), day(300)),
        ],
        "purchase_orders": orders,
        "stock_movements": movements,
        "sales_transactions": sales,
        "sales_csv_lines": _generate_pos_lines(),
        "customer_factors": _generate_vectors(rng, [*customers[3:], "never"])
        + [("c1", [0.0] * 30)],
        "product_factors": _generate_vectors(rng, products[:7])
        + [(product_id, [0.25] * 30) for product_id in ("p～", "p😀", "unsold")],
        "score_requests": [
            (
                number,
                timestamp_at(rng.randint(25, SALES_DAYS + 6), 23, 59),
                rng.choice([*customers, None]),
                rng.choice([*products, None]),
            )
            for number in range(80)
        ],
    }


def _generate_sales(
    rng: random.Random, products: list[str], customers: list[str]
) -> list[tuple]:
    rows = []
    for number in range(400):
        sold_at = timestamp_at(
            rng.randint(2, SALES_DAYS - 1), rng.randint(0, 23), rng.randint(0, 59)
        )
        load_delay = dt.timedelta(rng.choice([1, 1, 1, 2, 45]))
        rows.append(
            make_sale(
                f"t{number % 370}",
                sold_at,
                product_id=rng.choice([*products, None, *["p1"] * 8]),
                price=rng.choice([0.0, 0.05, 1.15, 19.99, 561.5, None]),
                qty=rng.choice([-2, -1, 0, 1, 1, 2, 3, 48, None]),
                customer_id=rng.choice([*customers, None, *["c4"] * 12]),
                promotion_id=rng.choice([*"abefgz", *[None] * 6]),
                store_id=rng.choice(["s1", "s1", "s2", "outlet"]),
                po_id=rng.choice([None, f"o{rng.randint(0, 32)}"]),
                load_date=min(sold_at.date() + load_delay, day(SALES_DAYS + 1)),
            )
        )
    return [
        *rows,
        *rows[:15],
        make_sale("first", timestamp_at(1, 0), product_id=None),
        make_sale(
            "last", timestamp_at(SALES_DAYS, 3), product_id=None, customer_id=None
        ),
        make_sale(
            "clocks-go-forward",
            dt.datetime(2024, 3, 10, 2, 30),
            customer_id="night owl",
        ),
        make_sale("new-line", timestamp_at(SALES_DAYS - 3), product_id="late"),
        make_sale(
            "bulk-1", timestamp_at(45), product_id="p8", price=0.01, qty=2**31 - 1
        ),
        make_sale(
            "bulk-2", timestamp_at(45), product_id="p8", price=0.01, qty=2**31 - 1
        ),
        make_sale(
            "nothing-known", timestamp_at(70), customer_id="blank", price=None, qty=None
        ),
    ]


def _generate_orders_and_movements(
    rng: random.Random, products: list[str]
) -> tuple[list[tuple], list[tuple]]:
    def jitter_date(number: int) -> dt.date | None:
        return None if rng.random() < 0.08 else day(number + rng.randint(-4, 4))

    orders, movements = [], []
    for number in range(30):
        mfg_day = rng.randint(-30, SALES_DAYS + 5)
        expiry_day = mfg_day + rng.choice([8, 20, 60, 900])
        product_id = rng.choice(["p1", "p1", *products[:4], None, "unsold"])
        dates = (
            jitter_date(mfg_day),
            jitter_date(mfg_day + 3),
            jitter_date(mfg_day + 6),
            jitter_date(expiry_day),
        )
        price = rng.choice([1.15, 20.0, None])
        qty = rng.choice([6, 100, None])
        orders.append((f"o{number}", "w1", product_id, price, "piece", *dates, qty))
        for _ in range(rng.randint(0, 4)):
            po_id = rng.choice([f"o{number}"] * 10 + ["o31", None])
            store_id = rng.choice(["s1", "s1", "s2", "outlet", "idle", None])
            transfer = (
                jitter_date(mfg_day + 7),
                jitter_date(mfg_day + 9),
                store_id,
                "w1",
                rng.choice([3, 40, None]),
            )
            movements.append((f"m{len(movements)}", po_id, *transfer))
    return orders, movements + movements[:8]


def _generate_vectors(rng: random.Random, ids: list[str]) -> list[tuple]:
    return [
        (entity_id, [rng.randint(-8, 8) / 16 for _ in range(30)]) for entity_id in ids
    ]


def _generate_pos_lines() -> list[tuple]:
    first_export = [
        "\ufeff" + POS_HEADER + "\r",
        "t1,2024-03-10 02:30:00,p1,1.5,2.0,c1,,s1,o1\r",
        '"n,1",2024-02-29 23:59:59,"say ""hi""",-0.05,-2147483648,"",a," s1",',
        "",
        "n2,2024-03-01 10:00:00,p2,1,1,c1,,s1,o1",
        "n2,2024-03-01 10:00:00,,,,,,s2,",
        POS_HEADER,
        "t2,2024-03-01 10:00:00,p2,1,1,c1,,s1",
        't2,2024-03-01 10:00:00,"p2,1,1,c1,,s1,o1',
        ",2024-02-30 10:00:00,p2,1,1,c1,,s1,o1",
        "t3,2023-02-29 10:00:00,p2,x,1,c1,,s1,o1",
        "t4,2024-03-01 10:00:00,p2,1.234,1,c1,,s1,o1",
    ]
    second_export = ["\ufeff" + POS_HEADER, "t1,2024-03-11 09:00:00,p2,2,1,,,s1,"]
    files = {"export_1.csv": first_export, "export_2.csv": second_export}
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
