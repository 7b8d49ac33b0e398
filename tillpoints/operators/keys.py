"""Grouping and join keys for each grain used by the jobs."""

CHAIN_DAY_KEY = ["chain_code", "day"]
PRODUCT_DAY_KEY = [*CHAIN_DAY_KEY, "product_code"]
TICKET_KEY = [*CHAIN_DAY_KEY, "ticket_id"]

# One product on one ticket: the join key between the sales feed and the till feed.
LINE_KEY = [*TICKET_KEY, "product_code"]

# A finer grain than LINE_KEY only where a ticket's rows differ in store, customer, card or total.
TICKET_LINE_COLUMNS = [
    "day",
    "chain_code",
    "store_code",
    "ticket_id",
    "customer_id",
    "customer_type",
    "card_number",
    "ticket_total",
    "product_code",
]

# The grouping key for accrual and redemption entries.
ENTRY_KEY = [
    "day",
    "chain_code",
    "store_code",
    "product_code",
    "ticket_id",
    "customer_id",
    "customer_type",
]
