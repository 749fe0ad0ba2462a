"""Column expressions shared by the operators. All are built-in Spark functions."""

from ledgerlens.functions.calendar import day_name, day_of_week, iso_week, month_name
from ledgerlens.functions.numeric import (
    above,
    at_least,
    at_most,
    below,
    fratio,
    money_mean,
    exact_double,
    ratio,
    round_double,
    round_fraction,
    round_ratio,
    unscaled,
)
from ledgerlens.functions.temporal import event_time
from ledgerlens.functions.text import (
    count_text,
    fixed_text,
    money_text,
    name_list,
    normalise_type,
    strip_blanks,
)

__all__ = [
    "above",
    "at_least",
    "at_most",
    "below",
    "count_text",
    "day_name",
    "day_of_week",
    "event_time",
    "exact_double",
    "fixed_text",
    "fratio",
    "iso_week",
    "money_mean",
    "money_text",
    "month_name",
    "name_list",
    "normalise_type",
    "ratio",
    "round_double",
    "round_fraction",
    "round_ratio",
    "strip_blanks",
    "unscaled",
]
