"""Column expressions for monetary amounts. Decimals are used throughout so matching totals differ by exactly zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.config import CREDIT, DEBIT, LOAN_REVERSAL, RECHARGE_REVERSAL

AMOUNT = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `TOTAL_TYPE`."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def sum_or_null(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_where(condition: Column, amount_column: str) -> Column:
    """Sum the amounts in rows that match `condition`, returning 0 if there are none."""
    return total(when(condition, col(amount_column)))


def signed_bank_amount() -> Column:
    """Return a bank posting's signed amount: positive for a credit, negative for a debit, null for any other flag."""
    flag, amount = col("drcr_flag"), col("amount")
    return when(flag == CREDIT, amount).when(flag == DEBIT, -amount)


def signed_ledger_amount() -> Column:
    """Return a ledger entry's signed amount. Reversals are stored as positive amounts, so they are negated."""
    amount = col("amount_transferred")
    return when(
        col("comments").isin(RECHARGE_REVERSAL, LOAN_REVERSAL), -amount
    ).otherwise(amount)
