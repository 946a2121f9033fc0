"""Column expressions built only from Spark's native functions."""

from farebox.functions.calendar import (
    day_type_label,
    month_name,
    rounded_ratio,
    seconds_between,
)
from farebox.functions.codes import (
    PAYMENT_LABELS,
    RATE_LABELS,
    VENDOR_LABELS,
    decode,
    payment_label,
    rate_label,
    vendor_label,
)
from farebox.functions.paths import file_period_key, month_index, period_month_index

__all__ = [
    "PAYMENT_LABELS",
    "RATE_LABELS",
    "VENDOR_LABELS",
    "day_type_label",
    "decode",
    "file_period_key",
    "month_name",
    "payment_label",
    "period_month_index",
    "month_index",
    "rate_label",
    "rounded_ratio",
    "seconds_between",
    "vendor_label",
]
