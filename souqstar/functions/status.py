"""Status comparisons.

Statuses arrive with case and trailing-blank variants (``cancelled``,
``Delivered ``). A status matches a word when it equals the word ignoring
case and trailing blanks; a leading blank is a real difference, and a NULL
status matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order statuses the order system knows, in their canonical spelling.
CANONICAL_STATUSES = ("Delivered", "Shipped", "Processing", "Pending", "Cancelled", "Returned")


def _folded(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def status_is(col: Column | str, word: str) -> Column:
    """True when the status equals ``word`` ignoring case and trailing blanks.

    NULL statuses give NULL, which a filter treats as no match.
    """
    return _folded(col) == F.lit(word.lower())


def status_is_not(col: Column | str, word: str) -> Column:
    """True for a non-NULL status that does not match ``word``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (_folded(c) != F.lit(word.lower()))


def canonical_status(col: Column | str) -> Column:
    """Map a status to its canonical word after trimming blanks on both sides
    and folding case; anything else, NULL included, becomes ``unknown``."""
    c = F.col(col) if isinstance(col, str) else col
    folded = F.lower(F.trim(c))
    expr = F.lit("unknown")
    for word in reversed(CANONICAL_STATUSES):
        expr = F.when(folded == F.lit(word.lower()), F.lit(word)).otherwise(expr)
    return expr
