"""Currency conversion of rupiah amounts to euro cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed exchange rate: rupiah per euro.
IDR_PER_EUR = 17000

EUR_TYPE = "decimal(18,2)"


def to_eur(idr: Column | str, rate: float = IDR_PER_EUR) -> Column:
    """Convert a rupiah double to euros, rounded half away from zero to cents.

    The double ``idr / rate`` is scaled by 100, rounded as a double, then
    divided by 100 in decimal arithmetic so that no binary fraction is cast to
    a decimal (a plain cast would round 1.005 differently). An amount too large
    for the decimal gives NULL.
    """
    c = F.col(idr) if isinstance(idr, str) else idr
    cents = F.round(c / F.lit(float(rate)) * F.lit(100.0)).try_cast("decimal(20,0)")
    return (cents / F.lit(100).cast("decimal(3,0)")).try_cast(EUR_TYPE)
