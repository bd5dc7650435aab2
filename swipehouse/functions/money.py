"""Money expressions. Amounts are stored as doubles but summed as cents, so totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipehouse.functions import as_column

AMOUNT = "transaction_amount"

# Doubles have cent-level precision below this magnitude.
_EXACT_CENTS_BELOW = 1e13


def cents(amount_col: str = AMOUNT) -> Column:
    """Convert an amount column to integer cents, rounding half away from zero.

    Only amounts with fractional cents or very large magnitudes use the slower decimal cast.
    """
    rounded_cents = f"rint(`{amount_col}` * 100)"
    return F.expr(
        f"CASE WHEN {rounded_cents} / 100 = `{amount_col}` AND abs(`{amount_col}`) < {_EXACT_CENTS_BELOW:e}"
        f" THEN bigint({rounded_cents}) ELSE bigint(CAST(`{amount_col}` AS DECIMAL(20, 2)) * 100) END"
    )


def cents_to_decimal(amount_cents: Column | str) -> Column:
    """Convert integer cents to a ``decimal(18,2)`` amount."""
    return (as_column(amount_cents).cast("decimal(18,0)") * F.expr("0.01")).cast(
        "decimal(18,2)"
    )


def money_sum(amount_cents: Column | str, where: Column | None = None) -> Column:
    """Sum cents over the rows matching ``where`` as a decimal amount, returning 0 if no rows match."""
    filtered_cents = (
        as_column(amount_cents)
        if where is None
        else F.when(where, as_column(amount_cents))
    )
    return cents_to_decimal(F.coalesce(F.sum(filtered_cents), F.lit(0)))


def unrounded_sum(amount_col: str = AMOUNT) -> Column:
    """Sum an amount column as a double, returning null if it has no non-null values.

    Whole cents and sub-cent remainders are summed separately. Adding whole numbers is exact, so the result is
    deterministic for whole-cent amounts, and sub-cent precision is preserved for the rest.
    """
    whole_cents = f"IF(abs(`{amount_col}`) < {_EXACT_CENTS_BELOW:e}, rint(`{amount_col}` * 100), 0)"
    return F.expr(
        f"sum({whole_cents}) / 100 + sum(`{amount_col}` - {whole_cents} / 100)"
    )


def unrounded_mean(amount_col: str = AMOUNT) -> Column:
    """Return the mean of the non-null amounts, or null if there are none."""
    return F.try_divide(unrounded_sum(amount_col), F.count(amount_col))
