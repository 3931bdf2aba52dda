"""Normalisation of contact details used to recognise one person behind
several customer ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_email(col: Column | str = "email") -> Column:
    """Email trimmed of surrounding blanks and lower-cased; empty becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    e = F.lower(F.trim(c))
    return F.when(e == "", None).otherwise(e)


def normalized_phone(col: Column | str = "phone") -> Column:
    """Phone reduced to its digits, with the international ``+20`` prefix
    written as the national leading ``0``; empty becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    intl = F.ltrim(c).startswith("+20")
    p = F.when(intl, F.regexp_replace(digits, "^20", "0")).otherwise(digits)
    return F.when(p == "", None).otherwise(p)
