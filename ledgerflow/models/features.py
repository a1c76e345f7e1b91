"""Per-transaction features shared by the fraud models.

The service's own alert flag is excluded because the models should replace it, not reproduce it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, log1p, pmod, struct, when

from ledgerflow.functions.values import HOURS_PER_DAY, is_finite

_NIGHT_END_HOUR = 6


def log1p_amount(column: str) -> Column:
    """Return ``ln(1 + x)`` for a monetary column of a valid row, or 0 if it is not finite."""
    return when(is_finite(column), log1p(column)).otherwise(0.0)


def empties_sender() -> Column:
    """Return whether the sender's closing balance is zero."""
    return col("newbalanceOrig") == 0


def takes_exact_balance() -> Column:
    """Return whether the amount equals the sender's opening balance, a sign of account takeover."""
    return col("amount") == col("oldbalanceOrg")


def recipient_had_zero_balance() -> Column:
    """Return whether the recipient's opening balance is zero, as in a new mule account."""
    return col("oldbalanceDest") == 0


def at_night() -> Column:
    """Return whether the transaction is in the early hours of the day; false for a null step."""
    return (pmod("step", lit(HOURS_PER_DAY)) < _NIGHT_END_HOUR).eqNullSafe(True)


def type_key() -> Column:
    """Wrap ``type`` in a struct for use as a null-safe join key."""
    return struct("type")
