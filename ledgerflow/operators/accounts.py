"""Account-level views of the ledger. Transactions are deduplicated to their latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    struct,
    when,
)

from ledgerflow.functions.measures import totals
from ledgerflow.functions.values import (
    count_where,
    is_finite,
    is_merchant,
    sum_where,
    transaction_day,
)
from ledgerflow.operators.ordered import with_previous_value, with_time_slice
from ledgerflow.operators.versions import current_transactions, get_valid_transactions
from ledgerflow.schemas import BALANCE_COLUMNS

# Sort key for an account's entries. Within a transaction, the sender's entry comes first.
_ENTRY_ORDER = ("step", "txn_id", "is_recipient")
_ENTRY_INPUT_COLUMNS = ("step", "nameOrig", "nameDest", *BALANCE_COLUMNS)


def build_activity_profiles(txns: DataFrame) -> DataFrame:
    """Aggregate sent and received totals, counterparties, fraud and active period per account.

    Pre-aggregating by account pair spreads a hot account over many tasks and turns the distinct
    count into a plain count. Both directions share a row, so each payment is shuffled once.
    """
    payments = get_valid_transactions(
        txns,
        "nameOrig",
        "nameDest",
        "amount",
        "step",
        "isFraud",
        where=is_finite("amount"),
    )
    a_is_sender = expr("(nameOrig <= nameDest) IS TRUE")
    sender = col("nameOrig")
    recipient = col("nameDest")
    pairs = payments.groupBy(
        when(a_is_sender, sender).otherwise(recipient).alias("a"),
        when(a_is_sender, recipient).otherwise(sender).alias("b"),
    ).agg(
        struct(*totals(where=a_is_sender)).alias("from_a"),
        struct(*totals(where=~a_is_sender)).alias("from_b"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    sides = pairs.selectExpr(
        "stack(2, a, from_a, from_b, b, from_b, from_a) AS (account, sent, received)",
        "a <> b AS has_counterparty",
        "a <=> b AS pays_itself",
        "first_step",
        "last_step",
    )
    frauds = F.sum("sent.fraud_count") + sum_where(
        ~col("pays_itself"), "received.fraud_count"
    )
    return (
        sides.dropna(subset="account")
        .groupBy("account")
        .agg(
            F.sum("sent.amount_count").alias("sent_count"),
            F.sum("sent.amount_sum").alias("sent_amount"),
            F.sum("received.amount_count").alias("received_count"),
            F.sum("received.amount_sum").alias("received_amount"),
            count_where(col("has_counterparty")).alias("counterparties"),
            frauds.alias("fraud_count"),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
    )


def get_closing_balances(txns: DataFrame) -> DataFrame:
    """Return each customer's balance after the last valid transaction of each active day."""
    valid = get_valid_transactions(
        txns, *_ENTRY_INPUT_COLUMNS, where=col("step").isNotNull()
    )
    daily = (
        _build_customer_entries(valid)
        .groupBy("account", transaction_day())
        .agg(
            count("*").alias("entry_count"),
            F.max(struct(*_ENTRY_ORDER, "closing")).alias("last"),
        )
    )
    return daily.select(
        "account",
        "transaction_day",
        "entry_count",
        col("last.closing").alias("closing_balance"),
        col("last.txn_id").alias("last_txn_id"),
    )


def chain_breaks(
    txns: DataFrame, tolerance: float = 0.005, id_blocks: int | None = None
) -> DataFrame:
    """Find entries whose opening balance differs from the account's previous closing balance.

    A break indicates a missing or corrupt row in between. Data quality filters are not applied, as
    dropping rows would introduce false breaks. See ``with_time_slice`` for ``id_blocks``.
    """
    latest = current_transactions(
        txns, *_ENTRY_INPUT_COLUMNS, where=col("step").isNotNull()
    )
    entries = _build_customer_entries(latest).filter(is_finite("opening", "closing"))
    sliced = with_time_slice(entries, txns, id_blocks)
    lagged = with_previous_value(
        sliced, "account", _ENTRY_ORDER, struct("txn_id", "closing")
    )
    return lagged.filter(
        F.abs(col("opening") - col("previous.closing")) > tolerance
    ).select(
        "txn_id",
        when(col("is_recipient"), "recipient").otherwise("sender").alias("side"),
        "account",
        "step",
        col("previous.txn_id").alias("previous_txn_id"),
        col("previous.closing").alias("expected_balance"),
        col("opening").alias("found_balance"),
    )


def get_top_merchants(txns: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top merchants by amount received, with payer and fraud counts.

    Spark applies the rank filter both before and after the shuffle, so each map task emits at most
    ``per_day`` merchants per day.
    """
    is_sale = col("step").isNotNull() & is_finite("amount") & is_merchant("nameDest")
    sales = get_valid_transactions(
        txns, "step", "nameOrig", "nameDest", "amount", "isFraud", where=is_sale
    )
    daily_sales = sales.groupBy(
        transaction_day(), col("nameDest").alias("merchant")
    ).agg(
        count("*").alias("txn_count"),
        F.round(F.sum("amount"), 2).alias("total_amount"),
        count_distinct("nameOrig").alias("payers"),
        F.sum("isFraud").alias("fraud_count"),
    )
    rank_window = Window.partitionBy("transaction_day").orderBy(
        desc("total_amount"), "merchant"
    )
    day_rank = row_number().over(rank_window).alias("day_rank")
    ranked = daily_sales.select("transaction_day", day_rank, *daily_sales.columns[1:])
    return ranked.filter(col("day_rank") <= per_day)


def _build_customer_entries(txns: DataFrame) -> DataFrame:
    """Unpivot into sender and recipient entries, excluding merchants (no tracked balance)."""
    stack_expr = """stack(2,
        false, nameOrig, oldbalanceOrg, newbalanceOrig,
        true, nameDest, oldbalanceDest, newbalanceDest
    ) AS (is_recipient, account, opening, closing)"""
    return txns.selectExpr("txn_id", "step", stack_expr).filter(~is_merchant("account"))
