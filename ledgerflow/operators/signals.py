"""Fraud signals that compare a transaction with its accounts' prior activity.

History is aggregated per account and hour, so even the busiest account's window partition has no
more rows than there are hours in the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lead,
    least,
    struct,
    when,
    zeroifnull,
)

from ledgerflow.functions.values import (
    HOURS_PER_DAY,
    is_finite,
    is_type,
    pass_through_account,
    step_as_long,
)
from ledgerflow.functions.windows import preceding_rows_window
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import with_last_non_null, with_time_slice
from ledgerflow.operators.versions import get_valid_transactions
from ledgerflow.workspace import materialize


def compute_recipient_velocity(
    txns: DataFrame, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Aggregate payments to each transaction's recipient over the prior ``window_hours`` steps.

    The distinct sender count is exact without collecting sets. A sender stays in the recipient's
    window until its payment is ``window_hours`` old or is superseded by its next one, so the count
    is a running sum of +1 (entry) and -1 (expiry) deltas.
    """
    is_eligible = (
        col("step").isNotNull() & col("nameDest").isNotNull() & is_finite("amount")
    )
    payments = get_valid_transactions(
        txns, "nameDest", "step", "nameOrig", "amount", where=is_eligible
    )
    payments = materialize(payments).withColumn("hour", step_as_long())
    hour = col("hour")

    by_sender = payments.groupBy("nameDest", "nameOrig", "hour").agg(
        count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    next_payment_hour = lead("hour").over(
        Window.partitionBy("nameDest", "nameOrig").orderBy("hour")
    )
    sender_intervals = by_sender.withColumns(
        {
            "leaves": least(hour + window_hours, next_payment_hour),
            "named": expr("int(nameOrig IS NOT NULL)"),
        }
    )
    deltas = sender_intervals.selectExpr(
        "nameDest",
        "stack(2, hour, named, payments, amount, leaves, -named, NULL, NULL)"
        " AS (hour, senders, payments, amount)",
    )
    hourly = deltas.groupBy("nameDest", "hour").agg(
        *[F.sum(name).alias(name) for name in ("senders", "payments", "amount")]
    )

    prior_window = preceding_rows_window("nameDest", by=["hour"])
    lookback_window = prior_window.rangeBetween(-window_hours, -1)
    history = hourly.withColumns(
        {
            "prior_count": zeroifnull(F.sum("payments").over(lookback_window)),
            "prior_amount": zeroifnull(F.sum("amount").over(lookback_window)),
            "prior_senders": zeroifnull(F.sum("senders").over(prior_window)),
        }
    ).dropna(subset="payments")
    payment_keys = payments.select("txn_id", "nameDest", "step", "hour")
    return lookup_join(payment_keys, history, ["nameDest", "hour"]).select(
        "txn_id", "nameDest", "step", "prior_count", "prior_amount", "prior_senders"
    )


def find_unusual_amounts(
    txns: DataFrame, factor: float = 2, min_history: int = 5
) -> DataFrame:
    """Find transactions exceeding ``factor`` times the sender's maximum amount in earlier steps."""
    is_eligible = (
        col("step").isNotNull() & col("nameOrig").isNotNull() & is_finite("amount")
    )
    payments = get_valid_transactions(
        txns, "nameOrig", "step", "amount", "isFraud", where=is_eligible
    )
    payments = materialize(payments)
    hourly = payments.groupBy("nameOrig", "step").agg(
        count("*").alias("payments"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("peak"),
    )
    prior_window = preceding_rows_window("nameOrig", by=["step"])
    history = hourly.withColumns(
        {
            "prior_count": F.sum("payments").over(prior_window),
            "prior_max": F.max("peak").over(prior_window),
            "prior_mean": F.sum("total").over(prior_window)
            / F.sum("payments").over(prior_window),
        }
    )
    threshold = col("prior_max") * factor
    outlier_hours = history.filter(
        (col("prior_count") >= min_history) & (col("peak") > threshold)
    )
    outliers = lookup_join(payments, outlier_hours, ["nameOrig", "step"]).filter(
        col("amount") > threshold
    )
    return outliers.select(*payments.columns, "prior_count", "prior_max", "prior_mean")


def funded_cashouts(
    txns: DataFrame, max_hours: int = HOURS_PER_DAY, id_blocks: int | None = None
) -> DataFrame:
    """Match each cash-out to the latest transfer into its account within the prior ``max_hours``.

    Transfers and cash-outs share one timeline per account, so the cost is linear even when an
    account has many of each. See ``with_time_slice`` for ``id_blocks``.
    """
    legs = get_valid_transactions(
        txns.withColumns(
            {"account": pass_through_account(), "is_transfer": is_type("TRANSFER")}
        ),
        *("account", "is_transfer", "step", "amount", "isFraud"),
        where=col("account").isNotNull() & col("step").isNotNull(),
    )
    funding = when(col("is_transfer"), struct("txn_id", "step", "amount", "isFraud"))
    sliced_df = with_time_slice(legs.withColumn("funding", funding), txns, id_blocks)
    timeline = with_last_non_null(sliced_df, "account", ["step", "txn_id"], "funding")
    steps_between = step_as_long() - col("latest.step")
    return timeline.filter(~col("is_transfer") & (steps_between <= max_hours)).select(
        col("txn_id").alias("cashout_id"),
        col("latest.txn_id").alias("transfer_id"),
        "account",
        steps_between.cast("int").alias("steps_between"),
        col("latest.amount").alias("transfer_amount"),
        col("amount").alias("cashout_amount"),
        (col("latest.isFraud") + col("isFraud")).alias("fraud_legs"),
    )
