"""Generate synthetic test inputs with frequent data quality issues of every kind.

Codes are drawn from small sets so that duplicate keys, ties and near matches occur naturally.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

CENT = Decimal("0.01")
PRODUCTS = [f"{number:018d}" for number in (500, 501, 502, 508, 509, 7, 8, 9)] + [
    "500",
    "é\n'x",
]
PROMOS = ["0"] * 6 + [
    "1",
    "1",
    "01",
    "000001",
    "900",
    "907",
    "908",
    "1A",
    "11",
    "99999999999",
]
FEED_DATES = [
    date(2024, *day) for day in [(2, 28), (2, 29), (3, 1), (3, 10), (3, 24), (3, 26)]
]

# Store code, chain name, legacy code in the master data, legacy code in the POS feed, chain code.
STORES = [
    ("S001", "ALPHA", "TH2", "W07", "01"),
    ("S002", "BETA ", "I02", "I01", "02"),
    ("S003", "ALPHA", "0", None, "01"),
    ("S004", "BETA", "L04", "L04", "02"),
    ("S005", "ALPHA", "L04", "L04", "01"),
    ("S1901", "BETA", "L04 ", "L04", "02"),
    ("X001", "ALPHA", "L06", "L06", "01"),
    ("S007", "alpha", "L07", "w07", "01"),
    ("G001", "GAMMA", "L08", "L08", "03"),
]


def _to_day_key(value: date) -> int:
    return int(value.strftime("%Y%m%d"))


def _corrupt_rows(
    rng: Random, rows: list[dict], protected_columns: tuple[str, ...] = ()
) -> list[dict]:
    """Return shuffled rows with some values nulled, blanked or padded and some rows duplicated."""
    result = []
    for row in map(dict, rows):
        for column in sorted(row.keys() - set(protected_columns)):
            random_value = rng.random()
            if random_value < 0.02:
                row[column] = None
            elif isinstance(row[column], str) and random_value < 0.08:
                row[column] = rng.choice([row[column] + "  "] * 4 + ["", " "])
        result += [row] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(result)
    return result


def _generate_ticket(rng: Random, ticket_index: int) -> tuple[list[dict], list[dict]]:
    """Generate the sales feed rows and POS feed rows for one ticket."""
    store, _, _, legacy_code, chain_code = rng.choice(STORES[:2] * 3 + STORES)
    hour = rng.choice([0, 10, 10, 10, 11, 23])
    minute = rng.randrange(60)
    sale_time = datetime(*rng.choice(FEED_DATES).timetuple()[:3], hour, minute)
    day = rng.choice([_to_day_key(sale_time)] * 40 + [0, 20240230])
    pos_time = sale_time + timedelta(
        minutes=rng.choice([0] * 10 + [-6, -5, -1, 2, 5, 60])
    )
    customer_type = rng.choice([1, 1, 1, 1, 2, 3])
    customer = rng.randrange(12)
    sign = rng.choice([1] * 8 + [-1, -1, 0])

    def generate_load_time() -> datetime:
        return sale_time + timedelta(
            hours=rng.choice([0] * 12 + [-30, 48, 49, 72, 170, 200, 700])
        )

    lines = []
    for _ in range(rng.randint(1, 7)):
        cents = rng.choice(
            [rng.randrange(1, 4000)] * 30 + [375, 750] * 5 + [10**13 // 7]
        )
        gross = sign * cents * CENT
        lines.append(
            {
                "day": day,
                "product_code": rng.choice(PRODUCTS),
                "promo_code": rng.choice(PROMOS),
                "gross": gross,
                "net": rng.choice(
                    [gross, *[(gross / Decimal("1.18")).quantize(CENT)] * 3]
                ),
                "margin": (gross / 5).quantize(CENT),
                "quantity": sign * rng.choice([1, 1, 2, 3, Decimal("0.125")]),
                "discount": sign * rng.randrange(300) * CENT * (day != 20240301),
            }
        )
    ticket = {
        "chain_code": chain_code,
        "store_code": store,
        "ticket_id": f"{store}-{day}-001-{ticket_index % 40:04d}-{sale_time:%H%M}",
        "customer_id": None if customer_type == 3 else f"C{customer}",
        "customer_type": customer_type,
        "card_number": rng.choice([f"K{customer // 4}"] * 9 + [f"C{customer + 1}"]),
        "ticket_total": sum(line["gross"] for line in lines),
    }
    sales_rows = [ticket | line | {"loaded_at": generate_load_time()} for line in lines]
    for overrides in {"card_number": f"K{ticket_index}x"}, {
        "ticket_total": ticket["ticket_total"] + 9
    }:
        if rng.random() < 0.15:
            sales_rows.append(sales_rows[0] | overrides)

    time_strings = [f"{pos_time:%H:%M:%S}", f"{pos_time:%H:%M}"]
    pos_header = {
        "legacy_store_code": legacy_code,
        "time": rng.choice(time_strings * 9 + ["9:05", "24:00"]),
        "register": "001",
        "ticket_number": f"{ticket_index % 40:04d}",
        "points_ticket": rng.randrange(-2, 12),
        "cashier": f"E{rng.randrange(4)}",
        "raw_ticket_id": f'T"{ticket_index},\r\n',
    }
    pos_rows = []
    for line in lines + rng.sample(lines, rng.randrange(2)):
        points = {
            "points_spent": sign * rng.choice([0, 0, 0, 10, 10, 35]),
            "promo_units": 1,
        }
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            pos_rows.append(
                pos_header | line | points | {"loaded_at": generate_load_time()}
            )
    return sales_rows, pos_rows


def _generate_ledger(rng: Random) -> list[dict]:
    """Generate entries for August to January, except October, with duplicate loads on two days."""
    dates = [date(2023, 8, 1) + timedelta(offset) for offset in range(0, 184, 3)]
    entries = []
    for entry_index in range(700):
        day = _to_day_key(rng.choice(dates))
        is_accrual = rng.random() < 0.75
        net = rng.randrange(-500, 3000) * CENT
        entries.append(
            {
                "day": day,
                "month": day // 100,
                "chain_code": rng.choice(["01", "02"]),
                "store_code": rng.choice(STORES[:4])[0],
                "product_code": rng.choice(PRODUCTS + ["", "new ", PRODUCTS[0] + " "]),
                "ticket_id": f"T{entry_index // 2}",
                "customer_id": f"C{int(rng.expovariate(0.12))}",
                "discount_gross": 0 if is_accrual else 2,
                "discount_net": 0 if is_accrual else "1.695",
                "net_identified": rng.choice([net, 0]),
                "net": net,
                "points_redeemed": 0 if is_accrual else rng.choice([-5, 0, 5, 5, 10]),
                "points_accrued": (
                    (net / 7).quantize(Decimal("0.001")) if is_accrual else 0
                ),
                "entry_type": str(int(is_accrual)),
            }
        )
    required_columns = ("day", "month", "chain_code", "product_code", "entry_type")
    entries = _corrupt_rows(
        rng, entries, (*required_columns, "discount_net", "points_accrued")
    )
    load_counts = {_to_day_key(dates[3]): 2, _to_day_key(dates[45]): 3}
    entries = [row for row in entries if row["month"] != 202310]
    return [row for row in entries for _ in range(load_counts.get(row["day"], 1))]


def _generate_auxiliary_tables(
    rng: Random, sales_rows: list[dict]
) -> dict[str, list[dict]]:
    """Generate opening balances, audit reviews and a holdout experiment with two offers."""
    members = [f"C{number}" for number in range(60)] + ["C1", "C2 "]
    tables = {
        "opening_balances": [
            {
                "customer_id": customer_id,
                "chain_code": chain,
                "points": rng.randrange(-50, 900) * CENT,
            }
            for customer_id in members
            for chain in [rng.choice(["01", "01 ", "02", "03"])]
        ],
        "ticket_reviews": [
            {"review_id": review_id, "ticket_id": line["ticket_id"], "verdict": verdict}
            for review_id, line in enumerate(rng.sample(sales_rows, 80))
            for verdict in [rng.choice(["fraud", "cleared", "cleared ", "open"])]
        ],
        "offer_members": [
            {
                "customer_id": customer_id,
                "offer_code": rng.choice(["POINTS", "LETTER"]),
                "arm": arm,
            }
            for customer_id in members
            for arm in [rng.choice(["offered", "offered ", "held_out", "held_out"])]
        ],
        "offer_sales": [
            {
                "sale_id": sale_id,
                "customer_id": rng.choice(members),
                "net": sale_id % 40 - 5,
            }
            for sale_id in range(150)
        ],
    }
    return {name: _corrupt_rows(rng, rows) for name, rows in tables.items()}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = Random(seed)
    tickets = [_generate_ticket(rng, ticket_index) for ticket_index in range(320)]
    days = [_to_day_key(date(2023, 8, 1) + timedelta(offset)) for offset in range(250)]
    stores = [
        {
            "store_code": code,
            "chain_name": chain,
            "legacy_store_code": legacy_code,
            "region": region,
        }
        for code, chain, legacy_code, _, _ in [
            *STORES,
            STORES[0],
            (None, "ALPHA", "TH2", "", ""),
        ]
        for region in [rng.choice(["north", "south ", None])]
    ]
    store_keys = [(code, int(chain)) for code, *_, chain in STORES if code != "S003"]
    store_keys += [("S001 ", 1), (None, 2), ("S009", None)]
    control_totals = [
        {
            "day_key": _to_day_key(feed_date),
            "store_key": key,
            "loyalty_amount": -rng.randrange(900) * CENT,
        }
        for feed_date in FEED_DATES[:-1] + [date(2024, 3, 2)]
        for key in range(len(store_keys) + 1)
    ]
    products = [
        {
            "product_code": code,
            "category": rng.choice(["dairy", "Éclairs", "pets ", None]),
        }
        for code in [
            *PRODUCTS[:3],
            *PRODUCTS[4:],
            PRODUCTS[0],
            PRODUCTS[1] + " ",
            None,
            "unsold",
        ]
    ]
    dim_product_codes = [*PRODUCTS[:6], PRODUCTS[0] + " ", None]
    return {
        "sales_lines": _corrupt_rows(
            rng, [row for sales_rows, _ in tickets for row in sales_rows]
        ),
        "pos_lines": _corrupt_rows(
            rng, [row for _, pos_rows in tickets for row in pos_rows]
        ),
        "ledger_history": _generate_ledger(rng),
        "control_sales": _corrupt_rows(rng, control_totals),
        "products": products,
        "stores": stores,
        "calendar": [{"day": day} for day in days if day not in (20230804, 20240310)],
        "dim_day": [{"day_key": day} for day in days if day != 20240229],
        "dim_store": [
            {"store_key": key, "store_code": code, "chain_key": chain}
            for key, (code, chain) in enumerate(store_keys)
        ],
        "dim_product": [
            {"product_key": 10 * key, "product_code": code}
            for key, code in enumerate(dim_product_codes)
        ],
        **_generate_auxiliary_tables(
            rng, [row for sales_rows, _ in tickets for row in sales_rows]
        ),
    }
