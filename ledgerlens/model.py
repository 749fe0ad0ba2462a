"""Schemas, funnel definition and the thresholds every analysis shares."""

from __future__ import annotations

from dataclasses import dataclass

# Declared schemas of the stored ledgers, in stored column order.
LEDGER_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "ad_spend": [
        ("date", "date"),
        ("channel", "string"),
        ("campaign_id", "string"),
        ("spend", "decimal(12,2)"),
        ("spend_currency", "string"),
    ],
    "funnel_events": [
        ("event_id", "bigint"),
        ("event_time", "string"),
        ("user_id", "string"),
        ("event_type", "string"),
        ("channel", "string"),
        ("campaign_id", "string"),
        ("page_url", "string"),
        ("ingested_at", "timestamp_ntz"),
    ],
    "reported_revenue": [
        ("report_date", "date"),
        ("channel", "string"),
        ("campaign_id", "string"),
        ("user_id", "string"),
        ("txn_id", "string"),
        ("reported_revenue", "decimal(12,2)"),
    ],
    "finance_invoices": [
        ("invoice_id", "string"),
        ("user_id", "string"),
        ("txn_id", "string"),
        ("product_id", "string"),
        ("actual_revenue", "decimal(12,2)"),
        ("invoice_date", "date"),
        ("payment_status", "string"),
    ],
    "signup_events": [
        ("user_id", "string"),
        ("channel", "string"),
        ("campaign_id", "string"),
        ("event", "string"),
        ("event_date", "string"),
    ],
    "budget_plan": [
        ("channel", "string"),
        ("spend_delta", "decimal(12,2)"),
        ("plan_note", "string"),
    ],
}

# Columns a ledger cannot do without; the others load as typed NULL when absent.
REQUIRED_COLUMNS = {
    "ad_spend": ("date", "channel", "spend"),
    "funnel_events": ("event_time", "user_id", "event_type"),
    "reported_revenue": ("report_date", "channel", "reported_revenue"),
    "finance_invoices": ("invoice_date", "actual_revenue"),
    "signup_events": ("user_id", "event", "event_date"),
    "budget_plan": ("channel", "spend_delta"),
}

# Other spellings of ledger columns found in older exports, mapped to the declared names.
COLUMN_ALIASES = {
    "ad_spend": {"campaign": "channel", "currency": "spend_currency"},
    "funnel_events": {"event": "event_type", "event_date": "event_time", "timestamp": "event_time", "ts": "event_time",
                      "campaign": "channel"},
    "reported_revenue": {"date": "report_date", "campaign": "channel", "revenue": "reported_revenue"},
    "finance_invoices": {"date": "invoice_date", "revenue": "actual_revenue"},
    "budget_plan": {},
}

LEDGER_TABLES = ("ad_spend", "funnel_events", "reported_revenue", "finance_invoices")

# The column that dates each row of a ledger.
DATE_COLUMN = {
    "ad_spend": "date",
    "funnel_events": "event_time",
    "reported_revenue": "report_date",
    "finance_invoices": "invoice_date",
    "signup_events": "event_date",
}

MONEY = "decimal(38,2)"


@dataclass(frozen=True)
class FunnelSpec:
    """Ordered funnel stages, their display labels, the conversion stage and the intent stage."""

    stages: tuple[str, ...]
    labels: tuple[str, ...]
    conversion: str
    intent: str

    def order_of(self, stage: str) -> int:
        return self.stages.index(stage) + 1


# The site funnel: stage codes as the tag feed sends them (after trimming and
# lower-casing) and the labels the dashboards show. A checkout is the conversion.
STANDARD_FUNNEL = FunnelSpec(
    stages=("page_view", "add_to_cart", "checkout", "purchase"),
    labels=("Page View", "Add to Cart", "Checkout", "Purchase"),
    conversion="checkout",
    intent="add_to_cart",
)

# The subscription funnel, as the sign-up tool exports it. Paying is the conversion.
SIGNUP_FUNNEL = FunnelSpec(
    stages=("click", "signup", "paid"),
    labels=("Click", "Signup", "Paid"),
    conversion="paid",
    intent="signup",
)

# User id under which the shop's own staff test the site.
TEST_ACCOUNT = "qa-synthetic-0001"

# Audit period of the ledgers.
PERIOD_START = "2024-01-01"
PERIOD_END = "2024-06-30"

# Acquisition-cost target in currency units per customer.
CAC_TARGET = 100

# Data-quality statuses, from best to worst.
STATUS_RANK = {"PASS": 0, "WARNING": 1, "REVIEW": 2, "FAIL": 3}

# Severity priorities of the flag feed.
SEVERITY_PRIORITY = {"HIGH": 1, "MEDIUM": 2, "LOW": 3}

# Row-count bounds (low, high, expected) of the original small audit extract.
ROW_COUNT_BOUNDS = {
    "ad_spend": (58, 60, 58),
    "funnel_events": (145, 150, 145),
    "reported_revenue": (35, 37, 35),
    "finance_invoices": (24, 26, 24),
}

# Default size limit, in rows, under which a dimension-sized side may be broadcast.
BROADCAST_ROW_LIMIT = 200_000
