"""Account behaviour patterns. Transactions are deduplicated to their latest version.

Rows are pre-aggregated by hour or day before any window function runs, so even for a hot account
the window partition size is bounded by the number of hours in the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from ledgerflow.functions.measures import sum_totals, summary_columns, totals
from ledgerflow.functions.values import (
    count_where,
    is_finite,
    is_type,
    pass_through_account,
    round_to_cents,
    sum_where,
    transaction_day,
    step_as_long,
)
from ledgerflow.operators.versions import get_valid_transactions


def find_sender_bursts(
    txns: DataFrame, max_gap_hours: int = 1, min_txns: int = 3
) -> DataFrame:
    """Find per-sender bursts of ``min_txns`` or more transactions up to ``max_gap_hours`` apart."""
    usable = col("step").isNotNull() & col("nameOrig").isNotNull() & is_finite("amount")
    sent = get_valid_transactions(
        txns, "nameOrig", "step", "amount", "isFraud", where=usable
    )
    sender_window = Window.partitionBy("nameOrig").orderBy("step")
    is_new_burst = step_as_long() - lag("step").over(sender_window) > max_gap_hours
    return (
        sent.groupBy("nameOrig", "step")
        .agg(*totals())
        .withColumn("follows_a_pause", is_new_burst)
        .withColumn("burst_no", count_where(col("follows_a_pause")).over(sender_window))
        .groupBy("nameOrig", "burst_no")
        .agg(
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            F.sum("amount_count").alias("txn_count"),
            round_to_cents(F.sum("amount_sum")).alias("total_amount"),
            F.sum("fraud_count").alias("fraud_count"),
        )
        .filter(col("txn_count") >= min_txns)
        .drop("burst_no")
    )


def find_pass_through_days(txns: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find days when an account's cash-outs match inbound transfers within relative ``tolerance``.

    Comparing daily totals detects mule accounts that split or pool funds, which matching individual
    transfers to cash-outs of the same amount would miss.
    """
    legs = get_valid_transactions(
        txns.withColumns(
            {"account": pass_through_account(), "is_transfer": is_type("TRANSFER")}
        ),
        *("account", "is_transfer", "step", "amount", "isFraud"),
        where=col("account").isNotNull()
        & col("step").isNotNull()
        & is_finite("amount"),
    )
    is_transfer = col("is_transfer")
    inflow = col("transferred_in")
    daily_totals = legs.groupBy("account", transaction_day()).agg(
        count_where(is_transfer).alias("transfers"),
        round_to_cents(sum_where(is_transfer, "amount")).alias("transferred_in"),
        count_where(~is_transfer).alias("cashouts"),
        round_to_cents(sum_where(~is_transfer, "amount")).alias("cashed_out"),
        F.sum("isFraud").alias("fraud_count"),
    )
    is_pass_through = F.abs(col("cashed_out") - inflow) <= tolerance * inflow
    return daily_totals.filter((inflow > 0) & is_pass_through)


def summarize_by_new_payee(txns: DataFrame) -> DataFrame:
    """Summarize by type and ``new_payee`` (the sender had not paid them in any earlier hour).

    Shows how much fraud a confirmation step for first payments could prevent, and at what cost.
    """
    pair = ("nameOrig", "nameDest")
    usable = col("step").isNotNull() & is_finite("amount")
    payments = get_valid_transactions(
        txns, *pair, "step", "type", "amount", "isFraud", where=usable
    )
    first_step = F.min("step").over(Window.partitionBy(*pair))
    return (
        payments.dropna(subset=pair)
        .groupBy(*pair, "step", "type")
        .agg(*totals())
        .withColumn("new_payee", col("step") == first_step)
        .groupBy("type", "new_payee")
        .agg(*sum_totals())
        .select("type", "new_payee", *summary_columns())
    )
