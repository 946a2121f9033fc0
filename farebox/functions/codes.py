"""Decoding of the meter's numeric codes into labels.

The label lists are the published code books of the trip records. A code
that is not in a list decodes to the string ``None`` (a value, unlike code 5
of the payment list, ``Unknown``); a null code stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type code -> label.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Rate code -> label.
RATE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Vendor (meter provider) code -> label.
VENDOR_LABELS = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
}

# Payment code used when the driver entered none.
UNKNOWN_PAYMENT = 5

UNLISTED_LABEL = "None"


def decode(code: Column | str, labels: dict, unlisted: str | None = UNLISTED_LABEL) -> Column:
    """Map a code column through ``labels``.

    Compiles to one CASE expression, so it stays inside whole-stage codegen.
    Listed codes give their label, other non-null codes ``unlisted`` and a
    null code null.
    """
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in labels.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    other = F.when(c.isNotNull(), F.lit(unlisted))
    return other if expr is None else expr.otherwise(other)


def payment_label(code: Column | str = "payment_type") -> Column:
    """Payment type code -> label (Credit Card, Cash, ...)."""
    return decode(code, PAYMENT_LABELS)


def rate_label(code: Column | str = "rate_code_id") -> Column:
    """Rate code -> label (Standard rate, JFK, ...)."""
    return decode(code, RATE_LABELS)


def vendor_label(code: Column | str = "vendor_id") -> Column:
    """Vendor code -> meter provider name."""
    return decode(code, VENDOR_LABELS)
