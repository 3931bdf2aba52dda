"""Column expressions shared by the jobs (all built-in, JVM-side functions)."""

from souqstar.functions.status import status_is, status_is_not, canonical_status, CANONICAL_STATUSES
from souqstar.functions.dates import date_key, calendar_columns
from souqstar.functions.money import line_revenue, line_cost, money, ratio, rounded_ratio
from souqstar.functions.contact import normalized_email, normalized_phone

__all__ = [
    "status_is",
    "status_is_not",
    "canonical_status",
    "CANONICAL_STATUSES",
    "date_key",
    "calendar_columns",
    "line_revenue",
    "line_cost",
    "money",
    "ratio",
    "rounded_ratio",
    "normalized_email",
    "normalized_phone",
]
