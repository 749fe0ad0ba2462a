"""Reading ledgers and deriving the canonical views the analyses share."""

from ledgerlens.sources.canonical import (
    canonical_events,
    daily_finance,
    daily_reported,
    daily_spend,
    first_delivery,
    one_row,
    sized_broadcast,
    spend_rows,
    stages_by_user,
    valid_events,
)
from ledgerlens.sources.dates import parse_temporal
from ledgerlens.sources.events import signup_steps, stored_events
from ledgerlens.sources.tables import (
    Ledgers,
    MissingColumnError,
    conform,
    load_ledgers,
    read_table,
    table_path,
)

__all__ = [
    "Ledgers",
    "MissingColumnError",
    "canonical_events",
    "conform",
    "daily_finance",
    "daily_reported",
    "daily_spend",
    "first_delivery",
    "load_ledgers",
    "one_row",
    "parse_temporal",
    "read_table",
    "signup_steps",
    "sized_broadcast",
    "spend_rows",
    "stages_by_user",
    "stored_events",
    "table_path",
    "valid_events",
]
