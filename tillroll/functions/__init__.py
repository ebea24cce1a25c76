"""Column expressions shared by the operators: all JVM-side, no Python UDFs."""

from tillroll.functions.dates import (
    from_epoch_micros,
    from_epoch_millis,
    invoice_hour,
    invoice_month,
    month_label,
    month_start,
    parse_invoice_dates,
    to_epoch_micros,
    to_epoch_millis,
)
from tillroll.functions.labels import marker_caption, marker_radius, sales_label
from tillroll.functions.money import line_amount, money_total, to_money, weighted_money_total
from tillroll.functions.predicates import is_cancelled, not_cancelled, starts_cancelled
from tillroll.functions.text import UNICODE_WHITESPACE, invoice_key, normalize_description, strip_text

__all__ = [
    "UNICODE_WHITESPACE",
    "from_epoch_micros",
    "from_epoch_millis",
    "invoice_hour",
    "invoice_key",
    "invoice_month",
    "is_cancelled",
    "line_amount",
    "marker_caption",
    "marker_radius",
    "money_total",
    "month_label",
    "month_start",
    "normalize_description",
    "not_cancelled",
    "parse_invoice_dates",
    "sales_label",
    "starts_cancelled",
    "strip_text",
    "to_epoch_micros",
    "to_epoch_millis",
    "to_money",
    "weighted_money_total",
]
