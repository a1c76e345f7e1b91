"""The measures of the fraud summary, in two forms.

*Totals* (``amount_count``, ``amount_sum``, ``fraud_count``) are unrounded and additive across
groups, runs and loads. *Summary columns* are the published form, rounded once in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from ledgerflow.functions.values import count_where, sum_where
from ledgerflow.schemas import BIGINT, DOUBLE, columns

TOTALS_SCHEMA = columns(amount_count=BIGINT, amount_sum=DOUBLE, fraud_count=BIGINT)


def totals(where: Column | None = None) -> list[Column]:
    """Return aggregate expressions for transaction totals, optionally filtered by ``where``."""
    where = lit(True) if where is None else where
    return [
        count_where(where).alias("amount_count"),
        sum_where(where, "amount").alias("amount_sum"),
        sum_where(where, "isFraud").alias("fraud_count"),
    ]


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in TOTALS_SCHEMA.names]


def summary_columns() -> list[Column]:
    """Derive the published measures from totals. The fraud rate is by row count, not amount."""
    fraud_rate = try_divide("fraud_count", "amount_count")
    return [
        col("amount_count"),
        F.round("amount_sum", 2).alias("total_amount"),
        F.round(fraud_rate * 100, 2).alias("fraud_percentage"),
        col("fraud_count"),
    ]
