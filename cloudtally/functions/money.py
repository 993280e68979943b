"""Money aggregates.

Sums of doubles are not exact, so cent rounding of ``round(sum(x), 2)`` can
flip at a half cent. ``rounded_sum`` sums in a fixed-scale decimal, rounds
half away from zero there and only then returns a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact working type for money sums: 18 integer digits and 10 decimals per value.
MONEY_DECIMAL = "decimal(28,10)"


def rounded_sum(col_name: str, digits: int = 2) -> Column:
    """Exact decimal sum of a double column rounded to ``digits``; NULLs skipped, all-NULL gives NULL."""
    return F.round(F.sum(F.col(col_name).cast(MONEY_DECIMAL)), digits).cast("double")


def sums(columns: list[str], names: list[str] | None = None) -> list[Column]:
    """Plain double sums, named after ``names`` (default: the input names)."""
    names = names or columns
    return [F.sum(c).alias(n) for c, n in zip(columns, names)]
