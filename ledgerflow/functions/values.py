"""Money, time and account helpers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, rint, when

from ledgerflow.functions.rules import MERCHANT_PREFIX

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK


def is_finite(*columns: str | Column) -> Column:
    """Return true if no column is null, NaN or infinite. Spark sorts NaN above infinity."""
    return reduce(operator.and_, [F.abs(column) < float("inf") for column in columns])


def is_merchant(account_col: str) -> Column:
    """Return whether the account belongs to a merchant; null for a null account."""
    return col(account_col).startswith(MERCHANT_PREFIX)


def is_type(txn_type: str) -> Column:
    """Return whether the transaction type equals ``txn_type``; never null."""
    return col("type").eqNullSafe(txn_type)


def pass_through_account() -> Column:
    """Return the recipient of a transfer or the sender of a cash-out; null for other types."""
    return when(is_type("TRANSFER"), col("nameDest")).when(
        is_type("CASH_OUT"), col("nameOrig")
    )


def round_to_cents(money: Column) -> Column:
    """Round a double to two decimal places, half away from zero, exactly as ``F.round`` does.

    ``F.round`` converts every value to a decimal via a string, which dominates the cost of a
    projection. Nearly all values are far enough from a half cent for an arithmetic fast path.
    """
    cents = money * 100
    rounded_cents = rint(cents)
    use_fast_path = (F.abs(cents - rounded_cents) < 0.49) & (F.abs(cents) < 1e13)
    # Adding zero turns -0.0 into 0.0.
    return when(use_fast_path, rounded_cents / 100 + 0.0).otherwise(F.round(money, 2))


def sender_balance_delta() -> Column:
    """Return the sender's new minus old balance, unrounded; negative for a debit."""
    return col("newbalanceOrig") - col("oldbalanceOrg")


def recipient_balance_delta() -> Column:
    """Return the recipient's new minus old balance, unrounded."""
    return col("newbalanceDest") - col("oldbalanceDest")


def transaction_hour() -> Column:
    """Return the hour of the day. It keeps the sign of the step, so step -25 is hour -1."""
    return (col("step") % HOURS_PER_DAY).alias("transaction_hour")


def transaction_day() -> Column:
    """Return the day number. Steps 0 to 23 are day 0 and step -25 is day -2."""
    return floor(col("step") / HOURS_PER_DAY).alias("transaction_day")


def step_as_long() -> Column:
    """Cast the step to bigint so that adding hours to an extreme step cannot overflow."""
    return col("step").cast("bigint")


def band_floor(value_col: str, lower_bounds: Sequence[int]) -> Column:
    """Return the largest of the ascending ``lower_bounds`` that does not exceed the value."""
    candidates = [
        when(col(value_col) >= bound, bound) for bound in reversed(lower_bounds)
    ]
    return coalesce(*candidates).cast("bigint")


def count_where(condition: Column) -> Column:
    """Count the rows for which the condition is true."""
    return count(when(condition, True))


def sum_where(condition: Column, value: str | Column) -> Column:
    """Sum the value over rows that match the condition, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
