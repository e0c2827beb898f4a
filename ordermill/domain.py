"""Business constants shared by models, checks and reports."""

from datetime import date

# First and last day of the reporting calendar.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2018, 12, 31)

# Accepted values from the source order system.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Non-terminal order statuses, in lifecycle order.
UNFINISHED_STATUSES = ("created", "approved", "processing", "invoiced", "shipped")

# Regex that a valid ID must match in full.
ID_PATTERN = "[0-9a-f]{32}"

# Inclusive range of plausible values for each measure.
PLAUSIBLE_RANGES = {
    "price": (0, 100_000),
    "freight_value": (0, 10_000),
    "payment_value": (0, 100_000),
    "review_score": (1, 5),
    "delivery_days": (0, 365),
    "brl_per_usd": (1, 10),
}
MEAN_REVIEW_RANGE = (3.5, 4.5)

# Maximum number of delivered orders with no delivery timestamp before a warning becomes a failure.
UNDATED_DELIVERY_TOLERANCE = 20

# Amounts are in the quote currency; rates are quote currency units per unit of base currency.
BASE_CURRENCY = "USD"
QUOTE_CURRENCY = "BRL"

UNKNOWN_CATEGORY = "unknown"

# Number of entries in the dashboard's top-N rankings.
RANKING_SIZE = 12
