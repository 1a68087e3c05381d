"""Column expressions for dollar amounts. Arithmetic is decimal, and costs are rounded only once."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Price of one billing unit, in dollars.
DOLLARS_PER_UNIT = Decimal("0.07")

# The product of these two types has precision 38, the maximum Spark supports without rounding.
_UNITS_TYPE = "decimal(30,9)"
_DOLLAR_RATE_TYPE = "decimal(7,5)"


def token_cost(
    input_tokens: Column,
    output_tokens: Column,
    dollar_rate: Decimal = DOLLARS_PER_UNIT,
) -> Column:
    """Compute the dollar cost of summed token counts at the row's two ``dbu_per_*_token`` rates.

    The amount is exact until it is rounded half-up to cents. It is 0 if a count or a rate is null.
    """
    units = input_tokens * F.col("dbu_per_input_token")
    units += output_tokens * F.col("dbu_per_output_token")
    dollars = units.cast(_UNITS_TYPE) * _rate_literal(dollar_rate)
    return F.coalesce(F.round(dollars, 2), F.lit(0)).cast(MONEY)


def sum_dollars(amounts: Column | str) -> Column:
    """Sum dollar amounts as ``MONEY``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(MONEY)


def to_cents(dollars: Column) -> Column:
    """Convert a ``MONEY`` amount to integer cents."""
    return (dollars * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``MONEY`` amount."""
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY)


def _rate_literal(dollar_rate: Decimal) -> Column:
    rate = Decimal(str(dollar_rate))
    if not 0 <= rate < 100 or rate != round(rate, 5):
        raise ValueError(
            f"the dollar rate must be in [0, 100) with at most 5 decimals, not {rate}"
        )
    return F.lit(rate).cast(_DOLLAR_RATE_TYPE)
