"""Synthetic data for one trading day, small enough to calculate the expected close by hand."""

from __future__ import annotations

from tillpoints import Programme

DAY = 20200401
PROGRAMME = Programme(
    campaign_promos=("900",), campaign_products=("PM",), excluded_stores=("S004",)
)

# Ticket number -> (store, register, time, customer, ticket total).
TICKETS = {
    1: ("S001", "001", "09:30", "C1", 100),
    2: ("S002", "002", "10:15", "C2", 47.2),
    3: ("S001", "001", "11:00", None, 35.4),
    4: ("S004", "001", "12:00", "C1", 11.8),
    5: ("S001", "001", "13:00", "C2", -11.8),
    6: ("S001", "001", "14:00", "C1", 0),
    7: ("S002", "002", "15:00", "C2", 23.6),
}

# Ticket number, product, promotion, gross, net, discount, test scenario.
SALES = [
    (1, "P1", "1", 59, 50, 11.8, "a taxed redemption"),
    (1, "P2", "1", 41, 41, 5, "a tax-exempt redemption"),
    (2, "PM", "1", 11.8, 10, 5.9, "a redemption of a campaign product"),
    (2, "PM", "900", 11.8, 10, 2.36, "its campaign line"),
    (2, "PX", "0", 23.6, 20, 0, "a product outside the master"),
    (3, "P1", "0", 23.6, 20, 0, "an anonymous sale of an active product"),
    (3, "PA", "0", 11.8, 10, 0, "a product that no member bought"),
    (4, "P1", "1", 11.8, 10, 1.18, "a redemption in an excluded store"),
    (5, "P1", "0", -11.8, -10, 0, "a return"),
    (6, "P2", "0", 0, 0, 0, "a void"),
    (7, "P3", "1", 23.6, 20, 4.72, "a redemption without evidence at the till"),
]

# Ticket number, legacy store code, product, promotion, points printed, points spent.
SCANS = [
    (1, "W07", "P1", "1", 13, 400),
    (1, "W07", "P1", "1", 13, 400),
    (1, "W07", "P2", "0", 13, 200),
    (2, "I01", "PM", "1", 6, 100),
    (3, "W07", "P1", "0", 0, 0),
    (3, "W07", " ", "0", 0, 0),
    (4, "L04", "P1", "1", 1, 50),
    (5, None, "P1", "0", -1, 0),
    (7, "I02", "P3", "0", 3, 0),
]


def _make_sale(ticket_number, product, promo, gross, net, discount, _scenario) -> dict:
    store, register, time, customer, ticket_total = TICKETS[ticket_number]
    return {
        "day": DAY,
        "chain_code": "01",
        "store_code": store,
        "ticket_id": f"{store}-{DAY}-{register}-{ticket_number:04d}-{time.replace(':', '')}",
        "customer_id": customer,
        "customer_type": 1 if customer else 3,
        "card_number": customer,
        "product_code": product,
        "promo_code": promo,
        "gross": gross,
        "net": net,
        "discount": discount,
        "ticket_total": ticket_total,
    }


def _make_scan(
    ticket_number, legacy_code, product, promo, points_ticket, points_spent
) -> dict:
    _, register, time, _, _ = TICKETS[ticket_number]
    return {
        "day": DAY,
        "legacy_store_code": legacy_code,
        "time": time,
        "register": register,
        "ticket_number": f"{ticket_number:04d}",
        "product_code": product,
        "promo_code": promo,
        "points_ticket": points_ticket,
        "points_spent": points_spent,
        "promo_units": int(points_spent > 0),
    }


def build_tables() -> dict[str, list[dict]]:
    """Return the rows for the nine input tables of the daily close."""
    stores = {"S001": "TH2", "S002": "I02", "S004": "L04"}
    return {
        "sales_lines": [_make_sale(*line) for line in SALES],
        "pos_lines": [_make_scan(*line) for line in SCANS],
        "products": [{"product_code": code} for code in ("P1", "P2", "P3", "PM", "PA")],
        "stores": [
            {
                "store_code": code,
                "chain_name": "ALPHA",
                "legacy_store_code": legacy_code,
            }
            for code, legacy_code in stores.items()
        ],
        "calendar": [{"day": DAY}],
        "dim_day": [{"day_key": DAY}],
        "control_sales": [
            {"day_key": DAY, "store_key": key, "loyalty_amount": amount}
            for key, amount in enumerate([-20, -10])
        ],
        "dim_store": [
            {"store_key": key, "store_code": code, "chain_key": 1}
            for key, code in enumerate(stores)
        ],
        "dim_product": [
            {"product_key": key, "product_code": code}
            for key, code in enumerate(["P1", "P2", "PM", "PA"])
        ],
    }
