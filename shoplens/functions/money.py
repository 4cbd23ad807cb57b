"""Money arithmetic on decimals.

Amounts are ``decimal(10,2)``; sums widen to ``decimal(20,2)``. Rounding is
half up to cents, which Spark's ``round`` does for decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(20,2)"


def cents(value: Column) -> Column:
    """Round half up to two decimal places, as ``decimal(20,2)``."""
    return F.round(value, 2).cast(SUM_TYPE)


def money_literal(text: str) -> Column:
    return F.lit(text).cast("decimal(10,2)")
