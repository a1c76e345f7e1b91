"""Columns derived from a single transaction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.values import (
    recipient_balance_delta,
    round_to_cents,
    sender_balance_delta,
    transaction_day,
    transaction_hour,
)
from ledgerflow.schemas import BALANCE_COLUMNS, DOUBLE


def with_derived_columns(txns: DataFrame) -> DataFrame:
    """Add sender and recipient balance changes, rounded to cents, and the transaction hour and day.

    For decimal or integer balances, the changes keep that exact numeric type.
    """
    all_doubles = all(txns.schema[name].dataType == DOUBLE for name in BALANCE_COLUMNS)
    round_amount = round_to_cents if all_doubles else partial(F.round, scale=2)
    return txns.withColumns(
        {
            "balance_change_orig": round_amount(sender_balance_delta()),
            "balance_change_dest": round_amount(recipient_balance_delta()),
            "transaction_hour": transaction_hour(),
            "transaction_day": transaction_day(),
        }
    )
